WITH cancelled AS (
    SELECT id FROM invoices
    WHERE invoice_status = 'active' AND payment_date IS NULL AND issue_date < TIMESTAMP '2016-08-01 12:00:00'
), returned AS (
    SELECT e.product_id, sum(d.quantity) AS returned
    FROM deals d
    JOIN cancelled c ON d.invoice_id = c.id
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    GROUP BY e.product_id
)
SELECT p.id AS product_id, p.storage_quantity AS storage_before, CAST(r.returned AS BIGINT) AS returned,
       CAST(p.storage_quantity + r.returned AS BIGINT) AS storage_after
FROM products p
JOIN returned r ON r.product_id = p.id
