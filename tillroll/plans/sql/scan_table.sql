-- Every receipt line.
SELECT customer_order_id, product_id, price_with_discount, product_amount FROM order_details
