WITH queue AS (
    SELECT id, payment_date FROM invoices
    WHERE invoice_status = 'active' AND payment_date IS NOT NULL AND export_time IS NULL
), demand AS (
    SELECT q.id AS invoice_id, q.payment_date, e.product_id, sum(d.quantity) AS demand
    FROM deals d
    JOIN queue q ON q.id = d.invoice_id
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    JOIN (SELECT DISTINCT id FROM products) p ON p.id = e.product_id
    GROUP BY q.id, q.payment_date, e.product_id
), cumulative AS (
    SELECT *, sum(demand) OVER (PARTITION BY product_id ORDER BY payment_date, invoice_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM demand
), fits AS (
    SELECT c.invoice_id, bool_and(c.running <= p.storage_quantity) AS ok
    FROM cumulative c
    JOIN products p ON p.id = c.product_id
    GROUP BY c.invoice_id
)
SELECT q.id AS invoice_id, coalesce(f.ok, true) AS released,
       CASE WHEN coalesce(f.ok, true) THEN TIMESTAMP '2016-08-01 12:00:00' END AS export_time
FROM queue q
LEFT JOIN fits f ON f.invoice_id = q.id
