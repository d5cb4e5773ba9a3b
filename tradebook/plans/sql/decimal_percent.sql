WITH members AS (
    SELECT group_id, count(DISTINCT customer_id) AS members,
           count(DISTINCT customer_id) FILTER (WHERE customer_id IN (SELECT customer_id FROM invoices)) AS buyers
    FROM customers_in_customers_group
    GROUP BY group_id
)
SELECT g.id AS group_id,
       CAST(coalesce(m.members, 0) AS BIGINT) AS members,
       CAST(coalesce(m.buyers, 0) AS BIGINT) AS buyers,
       CASE WHEN coalesce(m.members, 0) = 0 THEN NULL
            ELSE CAST((200 * m.buyers + m.members) // (2 * m.members) AS DECIMAL(18, 2)) END AS pct
FROM customers_groups g
LEFT JOIN members m ON m.group_id = g.id
