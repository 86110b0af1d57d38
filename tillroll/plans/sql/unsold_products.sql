-- Products on no receipt line.
SELECT p.id, p.product_title_id, p.price FROM product p
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.product_id = p.id)
