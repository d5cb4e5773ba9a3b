WITH items AS (
    SELECT DISTINCT l.invoice_id, e.product_id
    FROM deals l JOIN products_in_price_lists e ON e.id = l.product_in_price_id
    WHERE l.invoice_id IN (SELECT id FROM invoices WHERE invoice_status = 'active') AND e.product_id IN (SELECT id FROM products)
), held AS (
    SELECT product_id, count(*) AS n FROM items GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id GROUP BY ALL
), everything AS (
    SELECT count(DISTINCT invoice_id) AS n FROM items
)
SELECT product_a, product_b, together, a.n AS baskets_a, b.n AS baskets_b, CAST(together AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b CROSS JOIN everything t
WHERE together >= 5 AND together * t.n > a.n * b.n
