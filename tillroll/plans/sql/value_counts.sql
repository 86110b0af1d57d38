-- Receipts per customer value; the null group counts 0.
SELECT customer_id, COUNT(customer_id) AS n FROM customer_order GROUP BY customer_id
