SELECT id,
       CASE WHEN invoice_status = 'active' AND payment_date IS NULL AND issue_date < TIMESTAMP '2016-08-01 12:00:00'
            THEN 'cancelled' ELSE invoice_status END AS invoice_status,
       coalesce(invoice_status = 'active' AND payment_date IS NULL AND issue_date < TIMESTAMP '2016-08-01 12:00:00', false) AS changed
FROM invoices
