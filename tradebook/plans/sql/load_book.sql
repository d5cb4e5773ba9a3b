-- Rows are de-duplicated first (extra copies are repeats), audited, and rejected rows pass
-- their rejection down the foreign keys, parents first.
WITH d_customers AS (
    SELECT id, customers_type, count(*) AS copies FROM customers
    GROUP BY ALL
),
d_persons AS (
    SELECT id, last_name, first_name, patronymic, date_of_birth, passport_series, passport_id, home_address, phone_number, edited, count(*) AS copies FROM persons
    GROUP BY ALL
),
d_companies AS (
    SELECT id, company_name, company_address, phone_number, license_id, bank_details, category, edited, count(*) AS copies FROM companies
    GROUP BY ALL
),
d_customers_groups AS (
    SELECT id, group_name, count(*) AS copies FROM customers_groups
    GROUP BY ALL
),
d_customers_in_customers_group AS (
    SELECT customer_id, group_id, count(*) AS copies FROM customers_in_customers_group
    GROUP BY ALL
),
d_products AS (
    SELECT id, product_name, vendor_code, certificate_number, packaging, manufacturer, storage_quantity, count(*) AS copies FROM products
    GROUP BY ALL
),
d_price_lists AS (
    SELECT id, group_id, creation_date, category, count(*) AS copies FROM price_lists
    GROUP BY ALL
),
d_products_in_price_lists AS (
    SELECT id, price_list_id, product_id, product_price, count(*) AS copies FROM products_in_price_lists
    GROUP BY ALL
),
d_payment_documents AS (
    SELECT id, document_type, payment_date, payment_amount, count(*) AS copies FROM payment_documents
    GROUP BY ALL
),
d_invoices AS (
    SELECT id, customer_id, document_id, price_number, issue_date, payment_date, export_time, invoice_status, count(*) AS copies FROM invoices
    GROUP BY ALL
),
d_deals AS (
    SELECT id, invoice_id, product_in_price_id, quantity, count(*) AS copies FROM deals
    GROUP BY ALL
),
audit AS (
    SELECT DISTINCT * FROM (
        SELECT 'customers' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_customers AS customers WHERE id IS NULL
        UNION ALL
        SELECT 'customers' AS table_name, 'not_null:customers_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_customers AS customers WHERE customers_type IS NULL
        UNION ALL
        SELECT 'persons' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE id IS NULL
        UNION ALL
        SELECT 'persons' AS table_name, 'not_null:last_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE last_name IS NULL
        UNION ALL
        SELECT 'persons' AS table_name, 'not_null:first_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE first_name IS NULL
        UNION ALL
        SELECT 'persons' AS table_name, 'not_null:patronymic' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE patronymic IS NULL
        UNION ALL
        SELECT 'persons' AS table_name, 'not_null:date_of_birth' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE date_of_birth IS NULL
        UNION ALL
        SELECT 'persons' AS table_name, 'not_null:passport_series' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE passport_series IS NULL
        UNION ALL
        SELECT 'persons' AS table_name, 'not_null:passport_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE passport_id IS NULL
        UNION ALL
        SELECT 'persons' AS table_name, 'not_null:home_address' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE home_address IS NULL
        UNION ALL
        SELECT 'persons' AS table_name, 'not_null:phone_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE phone_number IS NULL
        UNION ALL
        SELECT 'companies' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE id IS NULL
        UNION ALL
        SELECT 'companies' AS table_name, 'not_null:company_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE company_name IS NULL
        UNION ALL
        SELECT 'companies' AS table_name, 'not_null:company_address' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE company_address IS NULL
        UNION ALL
        SELECT 'companies' AS table_name, 'not_null:phone_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE phone_number IS NULL
        UNION ALL
        SELECT 'companies' AS table_name, 'not_null:license_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE license_id IS NULL
        UNION ALL
        SELECT 'companies' AS table_name, 'not_null:bank_details' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE bank_details IS NULL
        UNION ALL
        SELECT 'companies' AS table_name, 'not_null:category' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE category IS NULL
        UNION ALL
        SELECT 'customers_groups' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_customers_groups AS customers_groups WHERE id IS NULL
        UNION ALL
        SELECT 'customers_groups' AS table_name, 'not_null:group_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_customers_groups AS customers_groups WHERE group_name IS NULL
        UNION ALL
        SELECT 'customers_in_customers_group' AS table_name, 'not_null:customer_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR) AS row_key FROM d_customers_in_customers_group AS customers_in_customers_group WHERE customer_id IS NULL
        UNION ALL
        SELECT 'customers_in_customers_group' AS table_name, 'not_null:group_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR) AS row_key FROM d_customers_in_customers_group AS customers_in_customers_group WHERE group_id IS NULL
        UNION ALL
        SELECT 'products' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE id IS NULL
        UNION ALL
        SELECT 'products' AS table_name, 'not_null:product_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE product_name IS NULL
        UNION ALL
        SELECT 'products' AS table_name, 'not_null:vendor_code' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE vendor_code IS NULL
        UNION ALL
        SELECT 'products' AS table_name, 'not_null:certificate_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE certificate_number IS NULL
        UNION ALL
        SELECT 'products' AS table_name, 'not_null:packaging' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE packaging IS NULL
        UNION ALL
        SELECT 'products' AS table_name, 'not_null:manufacturer' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE manufacturer IS NULL
        UNION ALL
        SELECT 'products' AS table_name, 'not_null:storage_quantity' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE storage_quantity IS NULL
        UNION ALL
        SELECT 'price_lists' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_price_lists AS price_lists WHERE id IS NULL
        UNION ALL
        SELECT 'price_lists' AS table_name, 'not_null:group_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_price_lists AS price_lists WHERE group_id IS NULL
        UNION ALL
        SELECT 'price_lists' AS table_name, 'not_null:creation_date' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_price_lists AS price_lists WHERE creation_date IS NULL
        UNION ALL
        SELECT 'price_lists' AS table_name, 'not_null:category' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_price_lists AS price_lists WHERE category IS NULL
        UNION ALL
        SELECT 'products_in_price_lists' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products_in_price_lists AS products_in_price_lists WHERE id IS NULL
        UNION ALL
        SELECT 'products_in_price_lists' AS table_name, 'not_null:price_list_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products_in_price_lists AS products_in_price_lists WHERE price_list_id IS NULL
        UNION ALL
        SELECT 'products_in_price_lists' AS table_name, 'not_null:product_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products_in_price_lists AS products_in_price_lists WHERE product_id IS NULL
        UNION ALL
        SELECT 'products_in_price_lists' AS table_name, 'not_null:product_price' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products_in_price_lists AS products_in_price_lists WHERE product_price IS NULL
        UNION ALL
        SELECT 'payment_documents' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_payment_documents AS payment_documents WHERE id IS NULL
        UNION ALL
        SELECT 'payment_documents' AS table_name, 'not_null:document_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_payment_documents AS payment_documents WHERE document_type IS NULL
        UNION ALL
        SELECT 'payment_documents' AS table_name, 'not_null:payment_amount' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_payment_documents AS payment_documents WHERE payment_amount IS NULL
        UNION ALL
        SELECT 'invoices' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_invoices AS invoices WHERE id IS NULL
        UNION ALL
        SELECT 'invoices' AS table_name, 'not_null:customer_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_invoices AS invoices WHERE customer_id IS NULL
        UNION ALL
        SELECT 'invoices' AS table_name, 'not_null:document_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_invoices AS invoices WHERE document_id IS NULL
        UNION ALL
        SELECT 'invoices' AS table_name, 'not_null:price_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_invoices AS invoices WHERE price_number IS NULL
        UNION ALL
        SELECT 'invoices' AS table_name, 'not_null:issue_date' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_invoices AS invoices WHERE issue_date IS NULL
        UNION ALL
        SELECT 'invoices' AS table_name, 'not_null:invoice_status' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_invoices AS invoices WHERE invoice_status IS NULL
        UNION ALL
        SELECT 'deals' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_deals AS deals WHERE id IS NULL
        UNION ALL
        SELECT 'deals' AS table_name, 'not_null:invoice_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_deals AS deals WHERE invoice_id IS NULL
        UNION ALL
        SELECT 'deals' AS table_name, 'not_null:product_in_price_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_deals AS deals WHERE product_in_price_id IS NULL
        UNION ALL
        SELECT 'deals' AS table_name, 'not_null:quantity' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_deals AS deals WHERE quantity IS NULL
        UNION ALL
        SELECT 'customers' AS table_name, 'max_length:customers_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_customers AS customers WHERE length(customers_type) > 16
        UNION ALL
        SELECT 'persons' AS table_name, 'max_length:last_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE length(last_name) > 30
        UNION ALL
        SELECT 'persons' AS table_name, 'max_length:first_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE length(first_name) > 30
        UNION ALL
        SELECT 'persons' AS table_name, 'max_length:patronymic' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE length(patronymic) > 30
        UNION ALL
        SELECT 'persons' AS table_name, 'max_length:passport_series' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE length(passport_series) > 5
        UNION ALL
        SELECT 'persons' AS table_name, 'max_length:passport_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE length(passport_id) > 6
        UNION ALL
        SELECT 'persons' AS table_name, 'max_length:home_address' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE length(home_address) > 60
        UNION ALL
        SELECT 'persons' AS table_name, 'max_length:phone_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE length(phone_number) > 16
        UNION ALL
        SELECT 'companies' AS table_name, 'max_length:company_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE length(company_name) > 40
        UNION ALL
        SELECT 'companies' AS table_name, 'max_length:company_address' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE length(company_address) > 40
        UNION ALL
        SELECT 'companies' AS table_name, 'max_length:phone_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE length(phone_number) > 16
        UNION ALL
        SELECT 'companies' AS table_name, 'max_length:license_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE length(license_id) > 20
        UNION ALL
        SELECT 'companies' AS table_name, 'max_length:bank_details' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE length(bank_details) > 40
        UNION ALL
        SELECT 'companies' AS table_name, 'max_length:category' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE length(category) > 30
        UNION ALL
        SELECT 'customers_groups' AS table_name, 'max_length:group_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_customers_groups AS customers_groups WHERE length(group_name) > 40
        UNION ALL
        SELECT 'products' AS table_name, 'max_length:product_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE length(product_name) > 40
        UNION ALL
        SELECT 'products' AS table_name, 'max_length:packaging' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE length(packaging) > 18
        UNION ALL
        SELECT 'products' AS table_name, 'max_length:manufacturer' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE length(manufacturer) > 40
        UNION ALL
        SELECT 'price_lists' AS table_name, 'max_length:category' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_price_lists AS price_lists WHERE length(category) > 40
        UNION ALL
        SELECT 'payment_documents' AS table_name, 'max_length:document_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_payment_documents AS payment_documents WHERE length(document_type) > 30
        UNION ALL
        SELECT 'invoices' AS table_name, 'max_length:invoice_status' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_invoices AS invoices WHERE length(invoice_status) > 30
        UNION ALL
        SELECT 'products_in_price_lists' AS table_name, 'range:product_price' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products_in_price_lists AS products_in_price_lists WHERE NOT (product_price BETWEEN -214748.3648 AND 214748.3647)
        UNION ALL
        SELECT 'customers' AS table_name, 'check:customer_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_customers AS customers WHERE customers_type NOT IN ('person', 'company')
        UNION ALL
        SELECT 'persons' AS table_name, 'check:passport_series' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE NOT regexp_full_match(passport_series, '[0-9]{2} [0-9]{2}')
        UNION ALL
        SELECT 'persons' AS table_name, 'check:passport_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE NOT regexp_full_match(passport_id, '[0-9]{6}')
        UNION ALL
        SELECT 'persons' AS table_name, 'check:person_phone' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE NOT regexp_full_match(phone_number, '\+7\([0-9]{3}\)[0-9]{3}-[0-9]{2}-[0-9]{2}')
        UNION ALL
        SELECT 'companies' AS table_name, 'check:company_phone' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE NOT regexp_full_match(phone_number, '\+7\([0-9]{3}\)[0-9]{3}-[0-9]{2}-[0-9]{2}')
        UNION ALL
        SELECT 'companies' AS table_name, 'check:license' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE NOT coalesce(regexp_full_match(trim(license_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(license_id, ' ') AS DOUBLE) > 0, license_id IS NULL)
        UNION ALL
        SELECT 'products' AS table_name, 'check:certificate_stock' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE NOT (certificate_number > 0 AND storage_quantity >= 0)
        UNION ALL
        SELECT 'products' AS table_name, 'check:packaging' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products AS products WHERE packaging NOT IN ('large', 'small')
        UNION ALL
        SELECT 'payment_documents' AS table_name, 'check:document_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_payment_documents AS payment_documents WHERE document_type NOT IN ('bank', 'cash')
        UNION ALL
        SELECT 'payment_documents' AS table_name, 'check:payment_amount' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_payment_documents AS payment_documents WHERE NOT (payment_amount > 0)
        UNION ALL
        SELECT 'invoices' AS table_name, 'check:price_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_invoices AS invoices WHERE NOT (price_number > 0)
        UNION ALL
        SELECT 'deals' AS table_name, 'check:quantity' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_deals AS deals WHERE NOT (quantity > 0)
        UNION ALL
        SELECT 'customers' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_customers x JOIN (SELECT id FROM d_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
        UNION ALL
        SELECT 'persons' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_persons x JOIN (SELECT id FROM d_persons WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
        UNION ALL
        SELECT 'companies' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_companies x JOIN (SELECT id FROM d_companies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
        UNION ALL
        SELECT 'customers_groups' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_customers_groups x JOIN (SELECT id FROM d_customers_groups WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
        UNION ALL
        SELECT 'products' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_products x JOIN (SELECT id FROM d_products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
        UNION ALL
        SELECT 'price_lists' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_price_lists x JOIN (SELECT id FROM d_price_lists WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
        UNION ALL
        SELECT 'products_in_price_lists' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_products_in_price_lists x JOIN (SELECT id FROM d_products_in_price_lists WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
        UNION ALL
        SELECT 'payment_documents' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_payment_documents x JOIN (SELECT id FROM d_payment_documents WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
        UNION ALL
        SELECT 'invoices' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_invoices x JOIN (SELECT id FROM d_invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
        UNION ALL
        SELECT 'deals' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_deals x JOIN (SELECT id FROM d_deals WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
        UNION ALL
        SELECT 'customers_in_customers_group' AS table_name, 'unique:customer_id,group_id' AS rule, CAST(x.customer_id AS VARCHAR) || ',' || CAST(x.group_id AS VARCHAR) AS row_key FROM d_customers_in_customers_group x JOIN (SELECT customer_id, group_id FROM d_customers_in_customers_group WHERE customer_id IS NOT NULL AND group_id IS NOT NULL GROUP BY customer_id, group_id HAVING count(*) > 1) k ON k.customer_id = x.customer_id AND k.group_id = x.group_id
        UNION ALL
        SELECT 'persons' AS table_name, 'unique:passport_series,passport_id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_persons x JOIN (SELECT passport_series, passport_id FROM d_persons WHERE edited IS NULL AND passport_series IS NOT NULL AND passport_id IS NOT NULL GROUP BY passport_series, passport_id HAVING count(*) > 1) k ON k.passport_series = x.passport_series AND k.passport_id = x.passport_id WHERE x.edited IS NULL
        UNION ALL
        SELECT 'companies' AS table_name, 'unique:company_name,license_id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_companies x JOIN (SELECT company_name, license_id FROM d_companies WHERE company_name IS NOT NULL AND license_id IS NOT NULL GROUP BY company_name, license_id HAVING count(*) > 1) k ON k.company_name = x.company_name AND k.license_id = x.license_id
        UNION ALL
        SELECT 'customers_groups' AS table_name, 'unique:group_name' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM d_customers_groups x JOIN (SELECT group_name FROM d_customers_groups WHERE group_name IS NOT NULL GROUP BY group_name HAVING count(*) > 1) k ON k.group_name = x.group_name
        UNION ALL
        SELECT 'persons' AS table_name, 'foreign_key:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_persons AS persons WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_customers p WHERE p.id = persons.id)
        UNION ALL
        SELECT 'companies' AS table_name, 'foreign_key:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_companies AS companies WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_customers p WHERE p.id = companies.id)
        UNION ALL
        SELECT 'customers_in_customers_group' AS table_name, 'foreign_key:customer_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR) AS row_key FROM d_customers_in_customers_group AS customers_in_customers_group WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_customers p WHERE p.id = customers_in_customers_group.customer_id)
        UNION ALL
        SELECT 'customers_in_customers_group' AS table_name, 'foreign_key:group_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR) AS row_key FROM d_customers_in_customers_group AS customers_in_customers_group WHERE group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_customers_groups p WHERE p.id = customers_in_customers_group.group_id)
        UNION ALL
        SELECT 'price_lists' AS table_name, 'foreign_key:group_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_price_lists AS price_lists WHERE group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_customers_groups p WHERE p.id = price_lists.group_id)
        UNION ALL
        SELECT 'products_in_price_lists' AS table_name, 'foreign_key:price_list_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products_in_price_lists AS products_in_price_lists WHERE price_list_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_price_lists p WHERE p.id = products_in_price_lists.price_list_id)
        UNION ALL
        SELECT 'products_in_price_lists' AS table_name, 'foreign_key:product_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_products_in_price_lists AS products_in_price_lists WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_products p WHERE p.id = products_in_price_lists.product_id)
        UNION ALL
        SELECT 'invoices' AS table_name, 'foreign_key:customer_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_invoices AS invoices WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_customers p WHERE p.id = invoices.customer_id)
        UNION ALL
        SELECT 'invoices' AS table_name, 'foreign_key:document_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_invoices AS invoices WHERE document_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_payment_documents p WHERE p.id = invoices.document_id)
        UNION ALL
        SELECT 'deals' AS table_name, 'foreign_key:invoice_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_deals AS deals WHERE invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_invoices p WHERE p.id = deals.invoice_id)
        UNION ALL
        SELECT 'deals' AS table_name, 'foreign_key:product_in_price_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM d_deals AS deals WHERE product_in_price_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_products_in_price_lists p WHERE p.id = deals.product_in_price_id)
    )
),
s_customers AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'customers' AND a.row_key IS NOT DISTINCT FROM CAST(s.id AS VARCHAR))
        OR false AS rejected
    FROM d_customers s
),
s_customers_groups AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'customers_groups' AND a.row_key IS NOT DISTINCT FROM CAST(s.id AS VARCHAR))
        OR false AS rejected
    FROM d_customers_groups s
),
s_products AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'products' AND a.row_key IS NOT DISTINCT FROM CAST(s.id AS VARCHAR))
        OR false AS rejected
    FROM d_products s
),
s_payment_documents AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'payment_documents' AND a.row_key IS NOT DISTINCT FROM CAST(s.id AS VARCHAR))
        OR false AS rejected
    FROM d_payment_documents s
),
s_persons AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'persons' AND a.row_key IS NOT DISTINCT FROM CAST(s.id AS VARCHAR))
        OR (s.id IS NOT NULL AND s.id IN (SELECT id FROM s_customers GROUP BY id HAVING bool_and(rejected))) AS rejected
    FROM d_persons s
),
s_companies AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'companies' AND a.row_key IS NOT DISTINCT FROM CAST(s.id AS VARCHAR))
        OR (s.id IS NOT NULL AND s.id IN (SELECT id FROM s_customers GROUP BY id HAVING bool_and(rejected))) AS rejected
    FROM d_companies s
),
s_customers_in_customers_group AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'customers_in_customers_group' AND a.row_key IS NOT DISTINCT FROM CAST(s.customer_id AS VARCHAR) || ',' || CAST(s.group_id AS VARCHAR))
        OR (s.customer_id IS NOT NULL AND s.customer_id IN (SELECT id FROM s_customers GROUP BY id HAVING bool_and(rejected))) OR (s.group_id IS NOT NULL AND s.group_id IN (SELECT id FROM s_customers_groups GROUP BY id HAVING bool_and(rejected))) AS rejected
    FROM d_customers_in_customers_group s
),
s_price_lists AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'price_lists' AND a.row_key IS NOT DISTINCT FROM CAST(s.id AS VARCHAR))
        OR (s.group_id IS NOT NULL AND s.group_id IN (SELECT id FROM s_customers_groups GROUP BY id HAVING bool_and(rejected))) AS rejected
    FROM d_price_lists s
),
s_products_in_price_lists AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'products_in_price_lists' AND a.row_key IS NOT DISTINCT FROM CAST(s.id AS VARCHAR))
        OR (s.price_list_id IS NOT NULL AND s.price_list_id IN (SELECT id FROM s_price_lists GROUP BY id HAVING bool_and(rejected))) OR (s.product_id IS NOT NULL AND s.product_id IN (SELECT id FROM s_products GROUP BY id HAVING bool_and(rejected))) AS rejected
    FROM d_products_in_price_lists s
),
s_invoices AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'invoices' AND a.row_key IS NOT DISTINCT FROM CAST(s.id AS VARCHAR))
        OR (s.customer_id IS NOT NULL AND s.customer_id IN (SELECT id FROM s_customers GROUP BY id HAVING bool_and(rejected))) OR (s.document_id IS NOT NULL AND s.document_id IN (SELECT id FROM s_payment_documents GROUP BY id HAVING bool_and(rejected))) AS rejected
    FROM d_invoices s
),
s_deals AS (
    SELECT s.*, EXISTS (SELECT 1 FROM audit a WHERE a.table_name = 'deals' AND a.row_key IS NOT DISTINCT FROM CAST(s.id AS VARCHAR))
        OR (s.invoice_id IS NOT NULL AND s.invoice_id IN (SELECT id FROM s_invoices GROUP BY id HAVING bool_and(rejected))) OR (s.product_in_price_id IS NOT NULL AND s.product_in_price_id IN (SELECT id FROM s_products_in_price_lists GROUP BY id HAVING bool_and(rejected))) AS rejected
    FROM d_deals s
)
SELECT table_name, rows_read, rows_kept, rows_read - rows_kept AS rows_rejected FROM (
SELECT 'customers' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_customers
UNION ALL
SELECT 'customers_groups' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_customers_groups
UNION ALL
SELECT 'products' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_products
UNION ALL
SELECT 'payment_documents' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_payment_documents
UNION ALL
SELECT 'persons' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_persons
UNION ALL
SELECT 'companies' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_companies
UNION ALL
SELECT 'customers_in_customers_group' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_customers_in_customers_group
UNION ALL
SELECT 'price_lists' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_price_lists
UNION ALL
SELECT 'products_in_price_lists' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_products_in_price_lists
UNION ALL
SELECT 'invoices' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_invoices
UNION ALL
SELECT 'deals' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_read, count(*) FILTER (WHERE NOT rejected) AS rows_kept FROM s_deals
)
