-- Products with a discontinued flag, false everywhere.
SELECT id, product_title_id, price, FALSE AS discontinued FROM product
