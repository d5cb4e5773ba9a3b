WITH groups AS (
    SELECT DISTINCT customer_id, group_id FROM customers_in_customers_group
    UNION ALL
    SELECT DISTINCT customer_id, 1 FROM invoices WHERE customer_id NOT IN (SELECT customer_id FROM customers_in_customers_group WHERE customer_id IS NOT NULL)
), held AS (
    SELECT i.id AS invoice_id, p.id AS list, p.creation_date
    FROM invoices i JOIN groups g USING (customer_id) JOIN price_lists p ON p.group_id = g.group_id AND p.creation_date <= CAST(i.issue_date AS DATE)
    WHERE i.invoice_status = 'active'
), newest AS (
    SELECT invoice_id, arg_max(list, (creation_date, list)) AS list FROM held GROUP BY invoice_id
)
SELECT l.id AS deal_id, l.invoice_id, CAST(l.quantity * e.product_price AS DECIMAL(38, 4)) AS charged, r.id AS right_entry_id,
       CAST(l.quantity * r.product_price AS DECIMAL(38, 4)) AS due, CAST(l.quantity * e.product_price - l.quantity * r.product_price AS DECIMAL(38, 4)) AS difference
FROM deals l
JOIN products_in_price_lists e ON e.id = l.product_in_price_id
JOIN newest n ON n.invoice_id = l.invoice_id
LEFT JOIN (
    SELECT price_list_id, product_id, min(id) AS id, arg_min(product_price, id) AS product_price FROM products_in_price_lists GROUP BY ALL
) r ON r.price_list_id = n.list AND r.product_id = e.product_id
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.invoice_id = l.invoice_id AND h.list = e.price_list_id)
