SELECT pl.id AS price_list_id, pl.category,
       CAST(sum(d.quantity) AS BIGINT) AS units_sold,
       count(DISTINCT i.customer_id) AS buyers
FROM deals d
JOIN invoices i ON d.invoice_id = i.id
JOIN products_in_price_lists e ON d.product_in_price_id = e.id
JOIN price_lists pl ON e.price_list_id = pl.id
WHERE month(i.payment_date) <= 2
GROUP BY pl.id, pl.category
