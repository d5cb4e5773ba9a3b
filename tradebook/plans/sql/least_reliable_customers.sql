WITH v AS (
    SELECT d.invoice_id, sum(CAST(d.quantity AS DECIMAL(10, 0)) * e.product_price) AS v
    FROM deals d
    JOIN products_in_price_lists e ON d.product_in_price_id = e.id
    GROUP BY d.invoice_id
), iv AS (
    SELECT i.customer_id, i.invoice_status, i.payment_date, coalesce(v.v, 0) AS v
    FROM invoices i
    LEFT JOIN v ON v.invoice_id = i.id
), per AS (
    SELECT c.id AS customer_id, c.customers_type AS customer_type,
           count(*) AS invoices,
           CAST(sum(iv.v) AS DECIMAL(38, 4)) AS potential_revenue,
           count(*) FILTER (WHERE iv.invoice_status = 'cancelled') AS cancelled_invoices,
           CAST(coalesce(sum(iv.v) FILTER (WHERE iv.invoice_status = 'cancelled'), 0) AS DECIMAL(38, 4)) AS lost_revenue,
           count(*) FILTER (WHERE iv.invoice_status IS DISTINCT FROM 'cancelled' AND iv.payment_date IS NULL) AS unpaid_invoices,
           CAST(coalesce(sum(iv.v) FILTER (WHERE iv.invoice_status IS DISTINCT FROM 'cancelled' AND iv.payment_date IS NULL), 0)
                AS DECIMAL(38, 4)) AS debt
    FROM customers c
    JOIN iv ON iv.customer_id = c.id
    GROUP BY c.id, c.customers_type
)
SELECT * FROM per
WHERE cancelled_invoices = (SELECT max(cancelled_invoices) FROM per) AND cancelled_invoices > 0
