-- Receipt lines held more often than in the distinct version of the table, with the surplus.
SELECT customer_order_id, product_id, price_with_discount, product_amount, 'left' AS side, COUNT(*) - 1 AS surplus
FROM order_details
GROUP BY customer_order_id, product_id, price_with_discount, product_amount
HAVING COUNT(*) > 1
