SELECT * FROM product_keys
