SELECT count(*) AS entries FROM products_in_price_lists GROUP BY ()
