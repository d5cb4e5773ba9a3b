SELECT id AS "Identifier", customer_id AS "Customer identifier", document_id AS "Payment document identifier",
       price_number AS "Price list number", issue_date AS "Issue date", payment_date AS "Payment date",
       export_time AS "Release time", invoice_status AS "Status"
FROM invoices
