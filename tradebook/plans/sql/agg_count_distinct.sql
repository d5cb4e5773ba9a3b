SELECT price_number, count(DISTINCT id) AS invoices, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT document_id) AS documents
FROM invoices
GROUP BY price_number
