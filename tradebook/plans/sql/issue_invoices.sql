WITH asked AS (
    SELECT customer_id, product_id, sum(quantity) AS quantity
    FROM (SELECT DISTINCT ON (id) * FROM sale_requests) WHERE quantity >= 1 GROUP BY ALL
), own_list AS (
    SELECT m.customer_id, arg_max(l.id, (l.creation_date, l.id)) AS list_id
    FROM customers_in_customers_group m JOIN price_lists l ON l.group_id = m.group_id
    WHERE l.creation_date <= DATE '2016-08-01' GROUP BY m.customer_id
), offers AS (
    SELECT price_list_id, product_id, min(id) AS entry_id FROM products_in_price_lists GROUP BY ALL
), decided AS (
    SELECT a.*, o.list_id, f.entry_id,
           CASE WHEN a.customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL) THEN 'unknown_customer'
                WHEN o.list_id IS NULL THEN 'no_list'
                WHEN f.entry_id IS NULL THEN 'not_in_list'
                WHEN a.quantity <= (SELECT max(storage_quantity) FROM products p WHERE p.id = a.product_id) THEN 'issued'
                ELSE 'out_of_stock' END AS outcome
    FROM asked a
    LEFT JOIN own_list o ON o.customer_id = a.customer_id
    LEFT JOIN offers f ON f.price_list_id = o.list_id AND f.product_id = a.product_id
), numbered AS (
    SELECT customer_id, (SELECT max(id) FROM invoices) + row_number() OVER (ORDER BY customer_id) AS invoice_id
    FROM (SELECT DISTINCT customer_id FROM decided WHERE outcome = 'issued')
)
SELECT d.customer_id, d.product_id, CAST(d.quantity AS BIGINT) AS quantity, d.outcome, n.invoice_id,
       CASE WHEN d.outcome = 'issued' THEN d.list_id END AS price_number,
       CASE WHEN d.outcome = 'issued' THEN d.entry_id END AS product_in_price_id
FROM decided d LEFT JOIN numbered n ON n.customer_id = d.customer_id AND d.outcome = 'issued'
