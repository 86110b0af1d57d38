-- Per receipt with lines: lines, items and exact total.
SELECT d.customer_order_id AS order_id, COUNT(*) AS lines, COUNT(d.product_id) AS items,
       SUM(d.price_with_discount * d.product_amount) AS total
FROM order_details d
WHERE EXISTS (SELECT 1 FROM customer_order o WHERE o.id = d.customer_order_id)
GROUP BY d.customer_order_id
