SELECT DISTINCT * FROM (
    SELECT 'customers' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM customers WHERE id IS NULL
    UNION ALL
    SELECT 'customers' AS table_name, 'not_null:customers_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM customers WHERE customers_type IS NULL
    UNION ALL
    SELECT 'persons' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE id IS NULL
    UNION ALL
    SELECT 'persons' AS table_name, 'not_null:last_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE last_name IS NULL
    UNION ALL
    SELECT 'persons' AS table_name, 'not_null:first_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE first_name IS NULL
    UNION ALL
    SELECT 'persons' AS table_name, 'not_null:patronymic' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE patronymic IS NULL
    UNION ALL
    SELECT 'persons' AS table_name, 'not_null:date_of_birth' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE date_of_birth IS NULL
    UNION ALL
    SELECT 'persons' AS table_name, 'not_null:passport_series' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE passport_series IS NULL
    UNION ALL
    SELECT 'persons' AS table_name, 'not_null:passport_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE passport_id IS NULL
    UNION ALL
    SELECT 'persons' AS table_name, 'not_null:home_address' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE home_address IS NULL
    UNION ALL
    SELECT 'persons' AS table_name, 'not_null:phone_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE phone_number IS NULL
    UNION ALL
    SELECT 'companies' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE id IS NULL
    UNION ALL
    SELECT 'companies' AS table_name, 'not_null:company_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE company_name IS NULL
    UNION ALL
    SELECT 'companies' AS table_name, 'not_null:company_address' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE company_address IS NULL
    UNION ALL
    SELECT 'companies' AS table_name, 'not_null:phone_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE phone_number IS NULL
    UNION ALL
    SELECT 'companies' AS table_name, 'not_null:license_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE license_id IS NULL
    UNION ALL
    SELECT 'companies' AS table_name, 'not_null:bank_details' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE bank_details IS NULL
    UNION ALL
    SELECT 'companies' AS table_name, 'not_null:category' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE category IS NULL
    UNION ALL
    SELECT 'customers_groups' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM customers_groups WHERE id IS NULL
    UNION ALL
    SELECT 'customers_groups' AS table_name, 'not_null:group_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM customers_groups WHERE group_name IS NULL
    UNION ALL
    SELECT 'customers_in_customers_group' AS table_name, 'not_null:customer_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR) AS row_key FROM customers_in_customers_group WHERE customer_id IS NULL
    UNION ALL
    SELECT 'customers_in_customers_group' AS table_name, 'not_null:group_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR) AS row_key FROM customers_in_customers_group WHERE group_id IS NULL
    UNION ALL
    SELECT 'products' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE id IS NULL
    UNION ALL
    SELECT 'products' AS table_name, 'not_null:product_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE product_name IS NULL
    UNION ALL
    SELECT 'products' AS table_name, 'not_null:vendor_code' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE vendor_code IS NULL
    UNION ALL
    SELECT 'products' AS table_name, 'not_null:certificate_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE certificate_number IS NULL
    UNION ALL
    SELECT 'products' AS table_name, 'not_null:packaging' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE packaging IS NULL
    UNION ALL
    SELECT 'products' AS table_name, 'not_null:manufacturer' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE manufacturer IS NULL
    UNION ALL
    SELECT 'products' AS table_name, 'not_null:storage_quantity' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE storage_quantity IS NULL
    UNION ALL
    SELECT 'price_lists' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM price_lists WHERE id IS NULL
    UNION ALL
    SELECT 'price_lists' AS table_name, 'not_null:group_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM price_lists WHERE group_id IS NULL
    UNION ALL
    SELECT 'price_lists' AS table_name, 'not_null:creation_date' AS rule, CAST(id AS VARCHAR) AS row_key FROM price_lists WHERE creation_date IS NULL
    UNION ALL
    SELECT 'price_lists' AS table_name, 'not_null:category' AS rule, CAST(id AS VARCHAR) AS row_key FROM price_lists WHERE category IS NULL
    UNION ALL
    SELECT 'products_in_price_lists' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM products_in_price_lists WHERE id IS NULL
    UNION ALL
    SELECT 'products_in_price_lists' AS table_name, 'not_null:price_list_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM products_in_price_lists WHERE price_list_id IS NULL
    UNION ALL
    SELECT 'products_in_price_lists' AS table_name, 'not_null:product_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM products_in_price_lists WHERE product_id IS NULL
    UNION ALL
    SELECT 'products_in_price_lists' AS table_name, 'not_null:product_price' AS rule, CAST(id AS VARCHAR) AS row_key FROM products_in_price_lists WHERE product_price IS NULL
    UNION ALL
    SELECT 'payment_documents' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM payment_documents WHERE id IS NULL
    UNION ALL
    SELECT 'payment_documents' AS table_name, 'not_null:document_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM payment_documents WHERE document_type IS NULL
    UNION ALL
    SELECT 'payment_documents' AS table_name, 'not_null:payment_amount' AS rule, CAST(id AS VARCHAR) AS row_key FROM payment_documents WHERE payment_amount IS NULL
    UNION ALL
    SELECT 'invoices' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM invoices WHERE id IS NULL
    UNION ALL
    SELECT 'invoices' AS table_name, 'not_null:customer_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM invoices WHERE customer_id IS NULL
    UNION ALL
    SELECT 'invoices' AS table_name, 'not_null:document_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM invoices WHERE document_id IS NULL
    UNION ALL
    SELECT 'invoices' AS table_name, 'not_null:price_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM invoices WHERE price_number IS NULL
    UNION ALL
    SELECT 'invoices' AS table_name, 'not_null:issue_date' AS rule, CAST(id AS VARCHAR) AS row_key FROM invoices WHERE issue_date IS NULL
    UNION ALL
    SELECT 'invoices' AS table_name, 'not_null:invoice_status' AS rule, CAST(id AS VARCHAR) AS row_key FROM invoices WHERE invoice_status IS NULL
    UNION ALL
    SELECT 'deals' AS table_name, 'not_null:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM deals WHERE id IS NULL
    UNION ALL
    SELECT 'deals' AS table_name, 'not_null:invoice_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM deals WHERE invoice_id IS NULL
    UNION ALL
    SELECT 'deals' AS table_name, 'not_null:product_in_price_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM deals WHERE product_in_price_id IS NULL
    UNION ALL
    SELECT 'deals' AS table_name, 'not_null:quantity' AS rule, CAST(id AS VARCHAR) AS row_key FROM deals WHERE quantity IS NULL
)
