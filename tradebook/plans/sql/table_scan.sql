SELECT id, customer_id, document_id, price_number, issue_date, payment_date, export_time, invoice_status FROM invoices
