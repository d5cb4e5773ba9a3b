-- Lines of invoices issued in a month numbered 2 or later (any year), each repeated once per line
-- of its invoice when the invoice is cancelled, as the historical query's outer join does.
WITH counted AS (
    SELECT d.id AS deal_id, d.invoice_id, d.quantity, e.product_price AS p, e.price_list_id, e.product_id,
           i.invoice_status
    FROM deals d
    JOIN invoices i ON d.invoice_id = i.id
    JOIN products_in_price_lists e ON d.product_in_price_id = e.id
    WHERE month(i.issue_date) >= 2
), fan AS (
    SELECT c.*, m.quantity AS m_quantity
    FROM counted c
    LEFT JOIN deals m ON m.invoice_id = c.invoice_id AND c.invoice_status = 'cancelled'
), per_product AS (
    SELECT product_id,
           count(DISTINCT price_list_id) AS price_lists,
           sum(CAST(p * 10000 AS HUGEINT)) AS n4,
           count(*) AS w,
           sum(quantity) AS units_sold,
           sum(CAST(quantity AS DECIMAL(10, 0)) * p) AS revenue,
           sum(m_quantity) AS units_returned,
           sum(CAST(m_quantity AS DECIMAL(10, 0)) * p) AS lost_revenue
    FROM fan
    GROUP BY product_id
)
SELECT pr.id AS product_id, pr.product_name, pp.price_lists,
       CAST(CAST(sign(pp.n4) * ((2 * abs(pp.n4) + pp.w) // (2 * pp.w)) AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4))
            AS DECIMAL(14, 4)) AS avg_price,
       CAST(pp.units_sold AS BIGINT) AS units_sold,
       CAST(pp.revenue AS DECIMAL(38, 4)) AS revenue,
       CAST(pp.units_returned AS BIGINT) AS units_returned,
       CAST(pp.lost_revenue AS DECIMAL(38, 4)) AS lost_revenue
FROM per_product pp
JOIN products pr ON pr.id = pp.product_id
