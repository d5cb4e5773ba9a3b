SELECT a.id, b.id AS cancelled_id
FROM invoices a
LEFT JOIN invoices b ON a.id = b.id AND b.invoice_status = 'cancelled'
