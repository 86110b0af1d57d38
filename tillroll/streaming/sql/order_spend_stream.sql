-- Exact spend per identified customer over all lines of its receipts.
SELECT o.customer_id, SUM(d.price_with_discount * d.product_amount) AS total_expenses
FROM order_details d
JOIN customer_order o ON o.id = d.customer_order_id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id
