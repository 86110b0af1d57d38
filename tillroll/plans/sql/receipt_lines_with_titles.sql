-- Receipt lines with their market, customer and product title.
SELECT d.customer_order_id, o.market_id, o.customer_id, d.product_id, t.title, d.price_with_discount, d.product_amount
FROM order_details d
JOIN customer_order o ON o.id = d.customer_order_id
JOIN product p ON p.id = d.product_id
JOIN product_title t ON t.id = p.product_title_id
