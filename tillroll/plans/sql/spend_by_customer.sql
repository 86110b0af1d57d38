-- Per identified customer: receipts with lines and exact total spend.
SELECT o.customer_id, COUNT(DISTINCT o.id) AS receipts, SUM(d.price_with_discount * d.product_amount) AS total_expenses
FROM customer_order o
JOIN order_details d ON d.customer_order_id = o.id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id
