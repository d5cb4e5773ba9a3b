SELECT id, customer_id, issue_date, invoice_status
FROM invoices
WHERE payment_date IS NULL AND issue_date < TIMESTAMP '2016-08-01 12:00:00'
