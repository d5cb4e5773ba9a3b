SELECT product_id, max(product_price) AS max_price
FROM products_in_price_lists
GROUP BY product_id
HAVING max(product_price) > 1000
ORDER BY 2 DESC
