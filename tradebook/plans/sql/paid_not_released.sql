-- For each report month, the invoices paid before the next month began whose goods had not left.
WITH months AS (
    SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS next_start
    FROM generate_series(TIMESTAMP '2013-09-01 00:00:00', TIMESTAMP '2016-07-01 00:00:00', INTERVAL 1 MONTH) AS t(m)
), vals AS (
    SELECT d.invoice_id, sum(CAST(d.quantity AS DECIMAL(10, 0)) * e.product_price) AS v
    FROM deals d
    JOIN products_in_price_lists e ON d.product_in_price_id = e.id
    GROUP BY d.invoice_id
)
SELECT m.month, i.customer_id, count(*) AS invoices, CAST(coalesce(sum(v.v), 0) AS DECIMAL(38, 4)) AS amount
FROM months m
JOIN invoices i
  ON i.invoice_status = 'active' AND i.payment_date < m.next_start
 AND (i.export_time IS NULL OR i.export_time >= m.next_start)
LEFT JOIN vals v ON v.invoice_id = i.id
GROUP BY m.month, i.customer_id
