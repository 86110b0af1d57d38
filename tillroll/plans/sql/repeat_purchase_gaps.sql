WITH visit AS (
  SELECT customer_id, epoch_us(operation_time) AS sold_at,
         LAG(epoch_us(operation_time)) OVER (PARTITION BY customer_id ORDER BY operation_time) AS previous
  FROM customer_order WHERE customer_id IS NOT NULL),
gap AS (SELECT customer_id, (sold_at - previous) / 86400000000.0 AS days FROM visit WHERE previous IS NOT NULL)
SELECT customer_id, COUNT(*) AS gaps, MEDIAN(CAST(days AS DOUBLE)) AS median_gap_days,
       (SELECT MEDIAN(CAST(days AS DOUBLE)) FROM gap) AS chain_median_gap_days
FROM gap GROUP BY customer_id
