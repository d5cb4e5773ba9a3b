SELECT p.id AS product_id, p.storage_quantity, CAST(x.demand AS BIGINT) AS demand
FROM products p
JOIN (SELECT e.product_id, sum(d.quantity) AS demand
      FROM deals d JOIN products_in_price_lists e ON d.product_in_price_id = e.id
      GROUP BY e.product_id) x ON x.product_id = p.id
