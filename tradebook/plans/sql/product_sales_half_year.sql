WITH pres AS (
    SELECT e.product_id, count(DISTINCT e.price_list_id) AS price_lists,
           sum(CAST(e.product_price * 10000 AS HUGEINT)) AS n4, count(*) AS w
    FROM products_in_price_lists e
    JOIN price_lists pl ON e.price_list_id = pl.id
    WHERE pl.creation_date <= DATE '2016-08-01'
    GROUP BY e.product_id
), sales AS (
    SELECT e.product_id,
           sum(d.quantity) FILTER (WHERE i.invoice_status = 'active') AS units_sold,
           sum(CAST(d.quantity AS DECIMAL(10, 0)) * e.product_price) FILTER (WHERE i.invoice_status = 'active') AS revenue,
           sum(d.quantity) FILTER (WHERE i.invoice_status = 'cancelled') AS units_returned,
           sum(CAST(d.quantity AS DECIMAL(10, 0)) * e.product_price) FILTER (WHERE i.invoice_status = 'cancelled') AS lost_revenue
    FROM deals d
    JOIN invoices i ON d.invoice_id = i.id
    JOIN products_in_price_lists e ON d.product_in_price_id = e.id
    WHERE i.issue_date > TIMESTAMP '2016-02-01 12:00:00' AND i.issue_date <= TIMESTAMP '2016-08-01 12:00:00'
    GROUP BY e.product_id
)
SELECT p.id AS product_id, p.product_name,
       CAST(coalesce(pres.price_lists, 0) AS BIGINT) AS price_lists,
       CASE WHEN pres.w IS NULL THEN NULL
            ELSE CAST(CAST(sign(pres.n4) * ((2 * abs(pres.n4) + pres.w) // (2 * pres.w)) AS DECIMAL(38, 0))
                      * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4))
       END AS avg_price,
       CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(38, 4)) AS revenue,
       CAST(coalesce(s.units_returned, 0) AS BIGINT) AS units_returned,
       CAST(coalesce(s.lost_revenue, 0) AS DECIMAL(38, 4)) AS lost_revenue
FROM products p
LEFT JOIN pres ON pres.product_id = p.id
LEFT JOIN sales s ON s.product_id = p.id
