-- The historical query's row fan-out, built literally: every line of an invoice, times every
-- line again when it is cancelled, times every line again when it is unpaid.
WITH lv AS (
    SELECT d.id AS deal_id, d.invoice_id, CAST(d.quantity AS DECIMAL(10, 0)) * e.product_price AS v
    FROM deals d
    LEFT JOIN products_in_price_lists e ON d.product_in_price_id = e.id
), fan AS (
    SELECT i.id, i.customer_id, l.v, c.deal_id AS c_deal, u.deal_id AS u_deal
    FROM invoices i
    LEFT JOIN lv l ON l.invoice_id = i.id
    LEFT JOIN lv c ON c.invoice_id = i.id AND i.invoice_status = 'cancelled'
    LEFT JOIN lv u ON u.invoice_id = i.id AND i.payment_date IS NULL
)
SELECT cu.id AS customer_id, cu.customers_type AS customer_type,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(sum(f.v) AS DECIMAL(38, 4)) AS potential_revenue,
       CAST(count(f.c_deal) AS BIGINT) AS cancelled_invoices,
       CAST(sum(CASE WHEN f.c_deal IS NOT NULL THEN f.v END) AS DECIMAL(38, 4)) AS lost_revenue,
       CAST(count(f.u_deal) AS BIGINT) AS unpaid_invoices,
       CAST(sum(CASE WHEN f.u_deal IS NOT NULL THEN f.v END) AS DECIMAL(38, 4)) AS debt
FROM customers cu
JOIN fan f ON f.customer_id = cu.id
GROUP BY cu.id, cu.customers_type
ORDER BY cancelled_invoices DESC
