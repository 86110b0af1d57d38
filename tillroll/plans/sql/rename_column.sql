-- Receipt lines with product_amount renamed to quantity.
SELECT customer_order_id, product_id, price_with_discount, product_amount AS quantity FROM order_details
