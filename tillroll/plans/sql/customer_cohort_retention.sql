WITH visit AS (
  SELECT DISTINCT customer_id, date_trunc('month', operation_time) AS month
  FROM customer_order WHERE customer_id IS NOT NULL),
joined AS (SELECT customer_id, MIN(month) AS cohort FROM visit GROUP BY customer_id),
size AS (SELECT cohort, COUNT(*) AS customers FROM joined GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_no, customers,
       COUNT(*) AS active, COUNT(*) / customers AS retention
FROM visit JOIN joined USING (customer_id) JOIN size USING (cohort)
GROUP BY cohort, month, customers
