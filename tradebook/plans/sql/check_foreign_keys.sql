SELECT DISTINCT * FROM (
    SELECT 'persons' AS table_name, 'foreign_key:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM persons WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = persons.id)
    UNION ALL
    SELECT 'companies' AS table_name, 'foreign_key:id' AS rule, CAST(id AS VARCHAR) AS row_key FROM companies WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = companies.id)
    UNION ALL
    SELECT 'customers_in_customers_group' AS table_name, 'foreign_key:customer_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR) AS row_key FROM customers_in_customers_group WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = customers_in_customers_group.customer_id)
    UNION ALL
    SELECT 'customers_in_customers_group' AS table_name, 'foreign_key:group_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(group_id AS VARCHAR) AS row_key FROM customers_in_customers_group WHERE group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_groups p WHERE p.id = customers_in_customers_group.group_id)
    UNION ALL
    SELECT 'price_lists' AS table_name, 'foreign_key:group_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM price_lists WHERE group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_groups p WHERE p.id = price_lists.group_id)
    UNION ALL
    SELECT 'products_in_price_lists' AS table_name, 'foreign_key:price_list_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM products_in_price_lists WHERE price_list_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM price_lists p WHERE p.id = products_in_price_lists.price_list_id)
    UNION ALL
    SELECT 'products_in_price_lists' AS table_name, 'foreign_key:product_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM products_in_price_lists WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = products_in_price_lists.product_id)
    UNION ALL
    SELECT 'invoices' AS table_name, 'foreign_key:customer_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM invoices WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = invoices.customer_id)
    UNION ALL
    SELECT 'invoices' AS table_name, 'foreign_key:document_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM invoices WHERE document_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_documents p WHERE p.id = invoices.document_id)
    UNION ALL
    SELECT 'deals' AS table_name, 'foreign_key:invoice_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM deals WHERE invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices p WHERE p.id = deals.invoice_id)
    UNION ALL
    SELECT 'deals' AS table_name, 'foreign_key:product_in_price_id' AS rule, CAST(id AS VARCHAR) AS row_key FROM deals WHERE product_in_price_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_in_price_lists p WHERE p.id = deals.product_in_price_id)
)
