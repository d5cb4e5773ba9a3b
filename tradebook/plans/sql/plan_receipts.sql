WITH lines AS (
    SELECT e.product_id, l.quantity, i.issue_date, i.payment_date, i.export_time
    FROM deals l JOIN products_in_price_lists e ON e.id = l.product_in_price_id JOIN invoices i ON i.id = l.invoice_id
    WHERE i.invoice_status = 'active'
), months AS (
    SELECT range AS month FROM range(TIMESTAMP '2016-02-01', TIMESTAMP '2016-09-01', INTERVAL 1 MONTH)
), sums AS (
    SELECT p.id, p.storage_quantity, m.month,
           coalesce((SELECT sum(quantity) FROM lines l WHERE l.product_id = p.id AND date_trunc('month', l.issue_date) = m.month), 0) AS sold,
           coalesce((SELECT sum(quantity) FROM lines l WHERE l.product_id = p.id AND l.issue_date < m.month AND l.issue_date >= m.month - INTERVAL 12 MONTH), 0) AS earlier,
           coalesce((SELECT sum(quantity) FROM lines l WHERE l.product_id = p.id AND l.payment_date IS NOT NULL AND l.export_time IS NULL), 0) AS owed
    FROM products p CROSS JOIN months m
)
SELECT id AS product_id, CAST(month AS DATE) AS month, CASE WHEN month < TIMESTAMP '2016-08-01' THEN CAST(sold AS BIGINT) END AS sold,
       greatest(earlier / 12.0, 0)::DOUBLE AS forecast,
       CASE WHEN month = TIMESTAMP '2016-08-01' THEN CAST(greatest(ceil(greatest(earlier, 0) / 12.0) + owed - storage_quantity, 0) AS BIGINT) END AS to_order
FROM sums
