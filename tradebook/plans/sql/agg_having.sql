SELECT customer_id, count(*) AS invoices, count(*) FILTER (WHERE invoice_status = 'cancelled') AS cancelled
FROM invoices
GROUP BY customer_id
HAVING count(*) FILTER (WHERE invoice_status = 'cancelled') = count(*) AND count(*) > 0
