WITH s AS (
    SELECT product_id, sum(CAST(product_price * 10000 AS HUGEINT)) AS n4, count(*) AS w
    FROM products_in_price_lists
    GROUP BY product_id
)
SELECT product_id,
       CAST(CAST(sign(n4) * ((2 * abs(n4) + w) // (2 * w)) AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(5, 4))
            AS DECIMAL(14, 4)) AS avg_price,
       w AS entries
FROM s
