WITH inactive AS (
  SELECT person_id FROM customer_account a WHERE registered_at < TIMESTAMP '2021-01-01'
  AND NOT EXISTS (SELECT 1 FROM customer_order o
                  WHERE o.customer_id = a.person_id AND o.operation_time >= TIMESTAMP '2021-01-01'))
SELECT id, CASE WHEN customer_id IN (SELECT person_id FROM inactive WHERE person_id IS NOT NULL) THEN NULL
                ELSE customer_id END AS customer_id, market_id, operation_time, loaded_at
FROM customer_order
