WITH demand AS (
    SELECT e.product_id, sum(d.quantity) AS demand
    FROM deals d
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    WHERE e.product_id IN (SELECT id FROM products)
    GROUP BY e.product_id
)
SELECT p.id AS product_id, CAST(x.demand AS BIGINT) AS demand,
       CAST(p.storage_quantity - x.demand AS BIGINT) AS stock_left,
       p.storage_quantity - x.demand < 0 AS oversold
FROM products p
JOIN demand x ON x.product_id = p.id
