SELECT DISTINCT c.id AS customer_id, CAST(1 AS BIGINT) AS group_id
FROM customers c
WHERE c.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers_in_customers_group m WHERE m.customer_id = c.id)
