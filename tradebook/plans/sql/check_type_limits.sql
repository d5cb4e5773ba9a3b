SELECT DISTINCT * FROM (
    SELECT 'customers' AS table_name, 'max_length:customers_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM customers WHERE length(customers_type) > 16
    UNION ALL
    SELECT 'persons' AS table_name, 'max_length:last_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE length(last_name) > 30
    UNION ALL
    SELECT 'persons' AS table_name, 'max_length:first_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE length(first_name) > 30
    UNION ALL
    SELECT 'persons' AS table_name, 'max_length:patronymic' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE length(patronymic) > 30
    UNION ALL
    SELECT 'persons' AS table_name, 'max_length:passport_series' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE length(passport_series) > 5
    UNION ALL
    SELECT 'persons' AS table_name, 'max_length:passport_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE length(passport_id) > 6
    UNION ALL
    SELECT 'persons' AS table_name, 'max_length:home_address' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE length(home_address) > 60
    UNION ALL
    SELECT 'persons' AS table_name, 'max_length:phone_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE length(phone_number) > 16
    UNION ALL
    SELECT 'companies' AS table_name, 'max_length:company_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE length(company_name) > 40
    UNION ALL
    SELECT 'companies' AS table_name, 'max_length:company_address' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE length(company_address) > 40
    UNION ALL
    SELECT 'companies' AS table_name, 'max_length:phone_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE length(phone_number) > 16
    UNION ALL
    SELECT 'companies' AS table_name, 'max_length:license_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE length(license_id) > 20
    UNION ALL
    SELECT 'companies' AS table_name, 'max_length:bank_details' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE length(bank_details) > 40
    UNION ALL
    SELECT 'companies' AS table_name, 'max_length:category' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE length(category) > 30
    UNION ALL
    SELECT 'customers_groups' AS table_name, 'max_length:group_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM customers_groups WHERE length(group_name) > 40
    UNION ALL
    SELECT 'products' AS table_name, 'max_length:product_name' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE length(product_name) > 40
    UNION ALL
    SELECT 'products' AS table_name, 'max_length:packaging' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE length(packaging) > 18
    UNION ALL
    SELECT 'products' AS table_name, 'max_length:manufacturer' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE length(manufacturer) > 40
    UNION ALL
    SELECT 'price_lists' AS table_name, 'max_length:category' AS rule, CAST(id AS VARCHAR) AS row_key FROM price_lists WHERE length(category) > 40
    UNION ALL
    SELECT 'payment_documents' AS table_name, 'max_length:document_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM payment_documents WHERE length(document_type) > 30
    UNION ALL
    SELECT 'invoices' AS table_name, 'max_length:invoice_status' AS rule, CAST(id AS VARCHAR) AS row_key FROM invoices WHERE length(invoice_status) > 30
    UNION ALL
    SELECT 'products_in_price_lists' AS table_name, 'range:product_price' AS rule, CAST(id AS VARCHAR) AS row_key FROM products_in_price_lists WHERE NOT (product_price BETWEEN -214748.3648 AND 214748.3647)
)
