SELECT id FROM products_in_price_lists
