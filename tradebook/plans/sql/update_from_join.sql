SELECT i.id,
       CASE WHEN i.invoice_status = 'active' AND pd.id IS NOT NULL THEN pd.payment_date ELSE i.payment_date END AS payment_date,
       (CASE WHEN i.invoice_status = 'active' AND pd.id IS NOT NULL THEN pd.payment_date ELSE i.payment_date END)
           IS DISTINCT FROM i.payment_date AS changed
FROM invoices i
LEFT JOIN payment_documents pd ON pd.id = i.document_id
