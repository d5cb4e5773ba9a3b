WITH months AS (
    SELECT CAST(range AS DATE) AS month FROM range(TIMESTAMP '2013-09-01', TIMESTAMP '2016-08-01', INTERVAL 1 MONTH)
), holders AS (
    SELECT vendor_code, min(id) AS product_id FROM products GROUP BY vendor_code
), moves AS (
    SELECT h.product_id, CAST(date_trunc('month', r.received_at) AS DATE) AS month, r.quantity AS received, 0 AS released
    FROM goods_receipts r JOIN holders h USING (vendor_code)
    UNION ALL
    SELECT e.product_id, CAST(date_trunc('month', i.export_time) AS DATE), 0, d.quantity
    FROM deals d
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    JOIN invoices i ON i.id = d.invoice_id
    WHERE i.export_time IS NOT NULL
), summed AS (
    SELECT product_id, month, sum(received) AS received, sum(released) AS released FROM moves GROUP BY ALL
), walked AS (
    SELECT p.product_id, m.month,
           coalesce(sum(s.received) FILTER (s.month = m.month), 0) AS received,
           coalesce(sum(s.released) FILTER (s.month = m.month), 0) AS released,
           coalesce(sum(s.received - s.released) FILTER (s.month > m.month), 0) AS gained
    FROM (SELECT DISTINCT id AS product_id FROM products) p CROSS JOIN months m
    LEFT JOIN summed s ON s.product_id = p.product_id
    GROUP BY ALL
), stocked AS (
    SELECT w.*, p.storage_quantity - gained AS closing, p.storage_quantity - gained - received + released AS opening
    FROM walked w JOIN products p ON p.id = w.product_id
)
SELECT product_id, month, CAST(received AS BIGINT) AS received, CAST(released AS BIGINT) AS released,
       CAST(opening AS BIGINT) AS opening_stock, CAST(closing AS BIGINT) AS closing_stock,
       CAST((opening + closing) * 0.5 AS DECIMAL(20, 1)) AS average_stock,
       CASE WHEN opening + closing > 0 THEN CAST(released AS DOUBLE) / (CAST(opening + closing AS DOUBLE) / 2) END AS turnover
FROM stocked
