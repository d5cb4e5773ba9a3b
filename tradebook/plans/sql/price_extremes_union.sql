SELECT product_id, max(product_price) AS price FROM products_in_price_lists GROUP BY product_id
UNION
SELECT product_id, min(product_price) AS price FROM products_in_price_lists GROUP BY product_id
ORDER BY 1
