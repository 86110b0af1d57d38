-- Receipt-line key groups that repeat or hold a null.
SELECT customer_order_id, product_id, COUNT(*) AS n
FROM order_details
GROUP BY customer_order_id, product_id
HAVING COUNT(*) > 1 OR customer_order_id IS NULL OR product_id IS NULL
