SELECT row_number() OVER (ORDER BY invoices DESC, customer_id ASC NULLS FIRST) AS position, customer_id, invoices
FROM (SELECT customer_id, count(*) AS invoices FROM invoices GROUP BY customer_id)
ORDER BY position
