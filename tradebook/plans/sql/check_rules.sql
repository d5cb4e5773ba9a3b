SELECT DISTINCT * FROM (
    SELECT 'customers' AS table_name, 'check:customer_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM customers WHERE customers_type NOT IN ('person', 'company')
    UNION ALL
    SELECT 'persons' AS table_name, 'check:passport_series' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE NOT regexp_full_match(passport_series, '[0-9]{2} [0-9]{2}')
    UNION ALL
    SELECT 'persons' AS table_name, 'check:passport_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE NOT regexp_full_match(passport_id, '[0-9]{6}')
    UNION ALL
    SELECT 'persons' AS table_name, 'check:person_phone' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE NOT regexp_full_match(phone_number, '\+7\([0-9]{3}\)[0-9]{3}-[0-9]{2}-[0-9]{2}')
    UNION ALL
    SELECT 'companies' AS table_name, 'check:company_phone' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE NOT regexp_full_match(phone_number, '\+7\([0-9]{3}\)[0-9]{3}-[0-9]{2}-[0-9]{2}')
    UNION ALL
    SELECT 'companies' AS table_name, 'check:license' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE NOT coalesce(regexp_full_match(trim(license_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(license_id, ' ') AS DOUBLE) > 0, license_id IS NULL)
    UNION ALL
    SELECT 'products' AS table_name, 'check:certificate_stock' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE NOT (certificate_number > 0 AND storage_quantity >= 0)
    UNION ALL
    SELECT 'products' AS table_name, 'check:packaging' AS rule, CAST(id AS VARCHAR) AS row_key FROM products WHERE packaging NOT IN ('large', 'small')
    UNION ALL
    SELECT 'payment_documents' AS table_name, 'check:document_type' AS rule, CAST(id AS VARCHAR) AS row_key FROM payment_documents WHERE document_type NOT IN ('bank', 'cash')
    UNION ALL
    SELECT 'payment_documents' AS table_name, 'check:payment_amount' AS rule, CAST(id AS VARCHAR) AS row_key FROM payment_documents WHERE NOT (payment_amount > 0)
    UNION ALL
    SELECT 'invoices' AS table_name, 'check:price_number' AS rule, CAST(id AS VARCHAR) AS row_key FROM invoices WHERE NOT (price_number > 0)
    UNION ALL
    SELECT 'deals' AS table_name, 'check:quantity' AS rule, CAST(id AS VARCHAR) AS row_key FROM deals WHERE NOT (quantity > 0)
)
