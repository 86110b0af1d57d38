-- Per market and month of sale: receipts, anonymous receipts and exact revenue.
WITH spend AS (
    SELECT customer_order_id, SUM(price_with_discount * product_amount) AS spend
    FROM order_details GROUP BY customer_order_id
)
SELECT o.market_id, CAST(date_trunc('month', o.operation_time) AS DATE) AS month, COUNT(*) AS receipts,
       COUNT(*) FILTER (WHERE o.customer_id IS NULL) AS anonymous, COALESCE(SUM(s.spend), 0) AS revenue
FROM customer_order o
LEFT JOIN spend s ON s.customer_order_id = o.id
GROUP BY o.market_id, CAST(date_trunc('month', o.operation_time) AS DATE)
