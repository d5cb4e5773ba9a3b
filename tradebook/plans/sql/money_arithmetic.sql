SELECT d.id AS deal_id, CAST(CAST(d.quantity AS DECIMAL(10, 0)) * e.product_price AS DECIMAL(21, 4)) AS line_value
FROM deals d
LEFT JOIN products_in_price_lists e ON d.product_in_price_id = e.id
