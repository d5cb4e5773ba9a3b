WITH win AS (
    SELECT * FROM invoices
    WHERE issue_date > TIMESTAMP '2015-08-01 12:00:00' AND issue_date <= TIMESTAMP '2016-08-01 12:00:00'
), per_cat AS (
    SELECT pl.category,
           count(DISTINCT w.id) AS invoices,
           count(DISTINCT CASE WHEN w.invoice_status = 'cancelled' THEN w.id END) AS cancelled_invoices,
           count(DISTINCT w.customer_id) AS buyers
    FROM win w
    JOIN price_lists pl ON w.price_number = pl.id
    GROUP BY pl.category
), elig AS (
    SELECT g.category, count(DISTINCT m.customer_id) AS eligible_buyers
    FROM (SELECT DISTINCT category, group_id FROM price_lists) g
    JOIN customers_in_customers_group m ON m.group_id = g.group_id
    GROUP BY g.category
)
SELECT p.category, p.invoices, p.cancelled_invoices, p.buyers,
       CAST(coalesce(e.eligible_buyers, 0) AS BIGINT) AS eligible_buyers,
       CASE WHEN coalesce(e.eligible_buyers, 0) = 0 THEN NULL
            ELSE CAST(CAST((20000 * p.buyers + e.eligible_buyers) // (2 * e.eligible_buyers) AS DECIMAL(20, 0))
                      * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2))
       END AS usage_pct
FROM per_cat p
LEFT JOIN elig e ON e.category = p.category
WHERE p.invoices = (SELECT max(invoices) FROM per_cat)
