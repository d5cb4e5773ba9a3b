WITH opened AS (
    SELECT i.id, i.issue_date, coalesce(i.payment_date, d.payment_date) AS paid
    FROM invoices i LEFT JOIN payment_documents d ON d.id = i.document_id
    WHERE i.invoice_status = 'active' AND i.export_time IS NULL
), demand AS (
    SELECT o.id, o.paid, e.product_id, sum(l.quantity) AS demand
    FROM opened o
    JOIN deals l ON l.invoice_id = o.id
    JOIN products_in_price_lists e ON e.id = l.product_in_price_id
    WHERE o.paid IS NOT NULL AND e.product_id IN (SELECT id FROM products)
    GROUP BY ALL
), queued AS (
    SELECT *, sum(demand) OVER (PARTITION BY product_id ORDER BY paid, id ROWS UNBOUNDED PRECEDING) AS running FROM demand
), fits AS (
    SELECT q.id, bool_and(q.running <= p.storage_quantity) AS ok FROM queued q JOIN products p ON p.id = q.product_id GROUP BY q.id
)
SELECT o.id AS invoice_id, o.paid AS payment_date,
       CASE WHEN o.paid IS NOT NULL THEN CASE WHEN coalesce(f.ok, true) THEN 'released' ELSE 'waiting' END
            WHEN o.issue_date < TIMESTAMP '2016-08-01 12:00:00' THEN 'cancelled' ELSE 'unpaid' END AS state
FROM opened o LEFT JOIN fits f ON f.id = o.id
