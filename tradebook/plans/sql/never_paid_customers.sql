WITH lt AS (
    SELECT d.invoice_id, sum(d.quantity) AS q, sum(CAST(d.quantity AS DECIMAL(10, 0)) * e.product_price) AS v
    FROM deals d
    LEFT JOIN products_in_price_lists e ON d.product_in_price_id = e.id
    GROUP BY d.invoice_id
), iv AS (
    SELECT i.customer_id, i.invoice_status, i.payment_date, coalesce(lt.q, 0) AS q, coalesce(lt.v, 0) AS v
    FROM invoices i
    LEFT JOIN lt ON lt.invoice_id = i.id
)
SELECT c.id AS customer_id, c.customers_type AS customer_type,
       count(*) AS invoices,
       CAST(sum(iv.q) AS BIGINT) AS units,
       CAST(sum(iv.v) AS DECIMAL(38, 4)) AS expected_revenue,
       count(*) FILTER (WHERE iv.invoice_status = 'cancelled') AS cancelled_invoices,
       CAST(coalesce(sum(iv.v) FILTER (WHERE iv.invoice_status = 'cancelled'), 0) AS DECIMAL(38, 4)) AS lost_revenue,
       CAST(coalesce(sum(iv.v) FILTER (WHERE iv.invoice_status IS DISTINCT FROM 'cancelled'), 0) AS DECIMAL(38, 4)) AS debt
FROM customers c
JOIN iv ON iv.customer_id = c.id
GROUP BY c.id, c.customers_type
HAVING count(iv.payment_date) = 0
