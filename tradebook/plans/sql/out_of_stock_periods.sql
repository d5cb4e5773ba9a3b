WITH sold AS (
    SELECT e.product_id, l.quantity, i.export_time, i.payment_date, i.invoice_status
    FROM deals l JOIN products_in_price_lists e ON e.id = l.product_in_price_id JOIN invoices i ON i.id = l.invoice_id
), moves AS (
    SELECT h.product_id, r.received_at AS moment, r.quantity AS gained
    FROM goods_receipts r JOIN (SELECT vendor_code, min(id) AS product_id FROM products GROUP BY vendor_code) h USING (vendor_code)
    UNION ALL
    SELECT product_id, export_time, -quantity FROM sold WHERE export_time IS NOT NULL
), instants AS (
    SELECT product_id, moment, sum(gained) AS gained FROM moves GROUP BY ALL
), levels AS (
    SELECT i.product_id, i.moment, p.storage_quantity - coalesce(sum(i.gained) OVER (PARTITION BY i.product_id ORDER BY i.moment DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS level,
           lead(i.moment) OVER (PARTITION BY i.product_id ORDER BY i.moment) AS following
    FROM instants i JOIN products p ON p.id = i.product_id
), runs AS (
    SELECT *, count(*) FILTER (level > 0) OVER (PARTITION BY product_id ORDER BY moment) AS run FROM levels
), periods AS (
    SELECT product_id, min(moment) AS started_at, arg_max(coalesce(following, TIMESTAMP '9999-01-01'), moment) AS ended, min(level) AS lowest FROM runs WHERE level <= 0 GROUP BY product_id, run
)
SELECT p.product_id, p.started_at, nullif(p.ended, TIMESTAMP '9999-01-01') AS ended_at, CAST(p.lowest AS BIGINT) AS lowest_level,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units_sold
FROM periods p LEFT JOIN sold s ON s.product_id = p.product_id AND s.invoice_status = 'active' AND s.payment_date >= p.started_at AND s.payment_date < p.ended
GROUP BY ALL
