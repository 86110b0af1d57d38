WITH effective AS (
  SELECT product_id, changed_at, arg_max(lower(op), change_id) AS op,
         arg_max(struct_pack(price := price), change_id) AS value
  FROM product_change GROUP BY product_id, changed_at),
event AS (
  SELECT id AS product_id, CAST(NULL AS TIMESTAMP) AS valid_from, 'insert' AS op, price FROM product
  UNION ALL SELECT product_id, changed_at, op, value.price FROM effective),
period AS (
  SELECT *, LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM event),
change AS (
  SELECT DISTINCT b.product_id, a.valid_from AS changed_at, b.price AS old_price, a.price AS new_price
  FROM period b JOIN period a ON a.product_id = b.product_id AND a.valid_from = b.valid_to
  WHERE a.op <> 'delete' AND b.op <> 'delete' AND a.price <> b.price
    AND a.valid_from - INTERVAL 28 DAY >= (SELECT MIN(operation_time) FROM customer_order)
    AND a.valid_from + INTERVAL 28 DAY <= (SELECT MAX(operation_time) FROM customer_order)),
sale AS (
  SELECT d.product_id, o.operation_time, d.product_amount
  FROM order_details d JOIN customer_order o ON o.id = d.customer_order_id)
SELECT c.product_id, c.changed_at, c.old_price, c.new_price,
       CAST(COALESCE(SUM(s.product_amount) FILTER (s.operation_time < c.changed_at), 0) AS BIGINT) AS units_before,
       CAST(COALESCE(SUM(s.product_amount) FILTER (s.operation_time >= c.changed_at), 0) AS BIGINT) AS units_after
FROM change c LEFT JOIN sale s ON s.product_id = c.product_id
  AND s.operation_time >= c.changed_at - INTERVAL 28 DAY AND s.operation_time < c.changed_at + INTERVAL 28 DAY
GROUP BY ALL
