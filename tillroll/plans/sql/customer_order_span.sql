-- Per identified customer: first and last purchase and number of receipts.
SELECT customer_id, MIN(operation_time) AS first_purchase, MAX(operation_time) AS last_purchase, COUNT(*) AS receipts
FROM customer_order WHERE customer_id IS NOT NULL GROUP BY customer_id
