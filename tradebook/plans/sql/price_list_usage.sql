-- Per price list, invoices of calendar year 2016 that name it in price_number.
WITH counted AS (
    SELECT i.id, i.customer_id, i.invoice_status, pl.id AS price_list_id, pl.group_id, pl.category
    FROM invoices i
    JOIN price_lists pl ON i.price_number = pl.id
    WHERE year(i.issue_date) = 2016
), per_list AS (
    SELECT price_list_id, group_id, category,
           count(DISTINCT id) AS invoices,
           count(DISTINCT CASE WHEN invoice_status = 'cancelled' THEN id END) AS cancelled_invoices,
           count(DISTINCT customer_id) AS buyers
    FROM counted
    GROUP BY price_list_id, group_id, category
), eligible AS (
    SELECT group_id, count(DISTINCT customer_id) AS eligible_buyers
    FROM customers_in_customers_group
    GROUP BY group_id
)
SELECT p.price_list_id, p.category, p.invoices, p.cancelled_invoices, p.buyers,
       CAST(coalesce(e.eligible_buyers, 0) AS BIGINT) AS eligible_buyers,
       CASE WHEN coalesce(e.eligible_buyers, 0) = 0 THEN NULL
            ELSE CAST((200 * p.buyers + e.eligible_buyers) // (2 * e.eligible_buyers) AS DECIMAL(18, 2))
       END AS usage_pct
FROM per_list p
LEFT JOIN eligible e ON p.group_id = e.group_id
ORDER BY p.invoices DESC
