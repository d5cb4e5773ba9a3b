SELECT DISTINCT * FROM (
    SELECT 'customers' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM customers x JOIN (SELECT id FROM customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
    UNION ALL
    SELECT 'persons' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM persons x JOIN (SELECT id FROM persons WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
    UNION ALL
    SELECT 'companies' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM companies x JOIN (SELECT id FROM companies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
    UNION ALL
    SELECT 'customers_groups' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM customers_groups x JOIN (SELECT id FROM customers_groups WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
    UNION ALL
    SELECT 'products' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM products x JOIN (SELECT id FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
    UNION ALL
    SELECT 'price_lists' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM price_lists x JOIN (SELECT id FROM price_lists WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
    UNION ALL
    SELECT 'products_in_price_lists' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM products_in_price_lists x JOIN (SELECT id FROM products_in_price_lists WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
    UNION ALL
    SELECT 'payment_documents' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM payment_documents x JOIN (SELECT id FROM payment_documents WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
    UNION ALL
    SELECT 'invoices' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM invoices x JOIN (SELECT id FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
    UNION ALL
    SELECT 'deals' AS table_name, 'unique:id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM deals x JOIN (SELECT id FROM deals WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) k ON k.id = x.id
    UNION ALL
    SELECT 'customers_in_customers_group' AS table_name, 'unique:customer_id,group_id' AS rule, CAST(x.customer_id AS VARCHAR) || ',' || CAST(x.group_id AS VARCHAR) AS row_key FROM customers_in_customers_group x JOIN (SELECT customer_id, group_id FROM customers_in_customers_group WHERE customer_id IS NOT NULL AND group_id IS NOT NULL GROUP BY customer_id, group_id HAVING count(*) > 1) k ON k.customer_id = x.customer_id AND k.group_id = x.group_id
    UNION ALL
    SELECT 'persons' AS table_name, 'unique:passport_series,passport_id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM persons x JOIN (SELECT passport_series, passport_id FROM persons WHERE edited IS NULL AND passport_series IS NOT NULL AND passport_id IS NOT NULL GROUP BY passport_series, passport_id HAVING count(*) > 1) k ON k.passport_series = x.passport_series AND k.passport_id = x.passport_id WHERE x.edited IS NULL
    UNION ALL
    SELECT 'companies' AS table_name, 'unique:company_name,license_id' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM companies x JOIN (SELECT company_name, license_id FROM companies WHERE company_name IS NOT NULL AND license_id IS NOT NULL GROUP BY company_name, license_id HAVING count(*) > 1) k ON k.company_name = x.company_name AND k.license_id = x.license_id
    UNION ALL
    SELECT 'customers_groups' AS table_name, 'unique:group_name' AS rule, CAST(x.id AS VARCHAR) AS row_key FROM customers_groups x JOIN (SELECT group_name FROM customers_groups WHERE group_name IS NOT NULL GROUP BY group_name HAVING count(*) > 1) k ON k.group_name = x.group_name
)
