WITH spend AS (SELECT customer_order_id AS id, sum(price_with_discount * product_amount) AS spend FROM order_details GROUP BY ALL),
flagged AS (
  SELECT o.customer_id, o.id, o.market_id, o.operation_time, s.spend,
         coalesce(o.operation_time - lag(o.operation_time) OVER w >= INTERVAL 2 HOUR, true) AS starts
  FROM customer_order o LEFT JOIN spend s USING (id) WHERE o.customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY o.customer_id ORDER BY o.operation_time, o.id)),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY customer_id ORDER BY operation_time, id) AS trip FROM flagged)
SELECT customer_id, min(operation_time) AS trip_start, max(operation_time) AS trip_end, count(*) AS receipts,
       count(DISTINCT market_id) AS markets, CAST(coalesce(sum(spend), 0) AS DECIMAL(38, 4)) AS spend
FROM numbered GROUP BY customer_id, trip
