SELECT c.id AS customer_id, i.id AS invoice_id, d.id AS deal_id, d.quantity, e.product_price
FROM customers c
LEFT JOIN invoices i ON i.customer_id = c.id
LEFT JOIN deals d ON d.invoice_id = i.id
LEFT JOIN products_in_price_lists e ON e.id = d.product_in_price_id
