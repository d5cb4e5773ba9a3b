-- Customers whose invoices are all cancelled and all have lines; each invoice's lines are joined
-- with its cancelled lines again, giving n*n rows per invoice.
WITH kept AS (
    SELECT c.id, c.customers_type
    FROM customers c
    WHERE EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = c.id)
      AND NOT EXISTS (
          SELECT 1 FROM invoices i
          WHERE i.customer_id = c.id
            AND (i.invoice_status IS DISTINCT FROM 'cancelled'
                 OR NOT EXISTS (SELECT 1 FROM deals d WHERE d.invoice_id = i.id)))
), lv AS (
    SELECT d.id AS deal_id, d.invoice_id, d.quantity, CAST(d.quantity AS DECIMAL(10, 0)) * e.product_price AS v
    FROM deals d
    LEFT JOIN products_in_price_lists e ON d.product_in_price_id = e.id
), fan AS (
    SELECT i.customer_id, l.quantity, l.v, c.deal_id AS c_deal
    FROM invoices i
    JOIN lv l ON l.invoice_id = i.id
    LEFT JOIN lv c ON c.invoice_id = i.id AND i.invoice_status = 'cancelled'
)
SELECT k.id AS customer_id, k.customers_type AS customer_type,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.v) AS DECIMAL(38, 4)) AS expected_revenue,
       CAST(count(f.c_deal) AS BIGINT) AS cancelled_invoices,
       CAST(sum(CASE WHEN f.c_deal IS NOT NULL THEN f.v END) AS DECIMAL(38, 4)) AS lost_revenue,
       CAST(sum(CASE WHEN f.c_deal IS NOT NULL THEN f.v END) AS DECIMAL(38, 4)) AS debt
FROM kept k
JOIN fan f ON f.customer_id = k.id
GROUP BY k.id, k.customers_type
