WITH demand AS (
    SELECT e.product_id, sum(d.quantity) AS demand
    FROM deals d
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    GROUP BY e.product_id
)
SELECT p.id AS product_id, CAST(x.demand AS BIGINT) AS demand, p.storage_quantity AS storage_before,
       CAST(greatest(x.demand - p.storage_quantity, 0) AS BIGINT) AS shortfall
FROM products p
JOIN demand x ON x.product_id = p.id
