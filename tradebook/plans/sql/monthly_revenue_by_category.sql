SELECT date_trunc('month', i.issue_date)::DATE AS month, l.category,
    sum(d.quantity)::BIGINT AS units, sum(d.quantity * e.product_price)::DECIMAL(38,4) AS revenue
FROM deals d
JOIN products_in_price_lists e ON e.id = d.product_in_price_id
JOIN invoices i ON i.id = d.invoice_id AND i.invoice_status = 'active'
JOIN price_lists l ON l.id = i.price_number
GROUP BY ALL
