SELECT d.id AS deal_id, i.id AS invoice_id, pd.id AS document_id, p.id AS product_id, p.storage_quantity, d.quantity
FROM products p
JOIN products_in_price_lists e ON e.product_id = p.id
JOIN deals d ON d.product_in_price_id = e.id
JOIN invoices i ON d.invoice_id = i.id
JOIN payment_documents pd ON i.document_id = pd.id
WHERE i.invoice_status = 'active' AND i.payment_date IS NULL
