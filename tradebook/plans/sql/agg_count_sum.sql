SELECT i.id AS invoice_id,
       count(d.id) AS line_count,
       CAST(sum(d.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(d.quantity AS DECIMAL(10, 0)) * e.product_price) AS DECIMAL(38, 4)) AS total_value
FROM invoices i
LEFT JOIN deals d ON d.invoice_id = i.id
LEFT JOIN products_in_price_lists e ON e.id = d.product_in_price_id
GROUP BY i.id
