WITH effective AS (
  SELECT product_id, changed_at, arg_max(lower(op), change_id) AS op,
         arg_max(struct_pack(title := product_title_id, price := price), change_id) AS value
  FROM product_change GROUP BY product_id, changed_at),
event AS (
  SELECT id AS product_id, CAST(NULL AS TIMESTAMP) AS valid_from, 'insert' AS op, product_title_id, price FROM product
  UNION ALL
  SELECT product_id, changed_at, op, value.title, value.price FROM effective),
period AS (
  SELECT *, LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM event)
SELECT product_id, valid_from, valid_to, product_title_id, price FROM period WHERE op <> 'delete'
