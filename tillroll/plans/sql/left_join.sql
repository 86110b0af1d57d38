-- Every receipt with its number of lines.
SELECT o.id AS order_id, COUNT(d.customer_order_id) AS line_count
FROM customer_order o
LEFT JOIN order_details d ON d.customer_order_id = o.id
GROUP BY o.id
