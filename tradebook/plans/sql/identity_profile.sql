SELECT table_name, CAST(1 AS BIGINT) AS seed, CAST(1 AS BIGINT) AS step, min_id, max_id, row_count,
       max_id - min_id + 1 - distinct_ids AS gaps
FROM (
    SELECT 'customers' AS table_name, min(id) AS min_id, max(id) AS max_id, count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM customers
    UNION ALL SELECT 'customers_groups', min(id), max(id), count(*), count(DISTINCT id) FROM customers_groups
    UNION ALL SELECT 'products', min(id), max(id), count(*), count(DISTINCT id) FROM products
    UNION ALL SELECT 'price_lists', min(id), max(id), count(*), count(DISTINCT id) FROM price_lists
    UNION ALL SELECT 'products_in_price_lists', min(id), max(id), count(*), count(DISTINCT id) FROM products_in_price_lists
    UNION ALL SELECT 'payment_documents', min(id), max(id), count(*), count(DISTINCT id) FROM payment_documents
    UNION ALL SELECT 'invoices', min(id), max(id), count(*), count(DISTINCT id) FROM invoices
    UNION ALL SELECT 'deals', min(id), max(id), count(*), count(DISTINCT id) FROM deals
)
