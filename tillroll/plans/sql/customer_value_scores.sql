WITH spend AS (
  SELECT customer_order_id, SUM(price_with_discount * product_amount) AS spend FROM order_details GROUP BY 1),
value AS (
  SELECT o.customer_id, MAX(o.operation_time) AS last_purchase, COUNT(*) AS receipts,
         CAST(COALESCE(SUM(s.spend), 0) AS DECIMAL(38, 4)) AS spend
  FROM customer_order o LEFT JOIN spend s ON s.customer_order_id = o.id WHERE o.customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, last_purchase, receipts, spend,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY receipts) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spend) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM value
