WITH change AS (
  SELECT DISTINCT change_id, product_id, lower(op) AS op, price, changed_at FROM product_change),
effective AS (
  SELECT product_id, changed_at, arg_max(struct_pack(op := op, price := price), change_id) AS value
  FROM change GROUP BY product_id, changed_at),
sold AS (
  SELECT o.market_id, o.operation_time, d.* FROM order_details d JOIN customer_order o ON o.id = d.customer_order_id),
priced AS (
  SELECT s.market_id, s.price_with_discount, s.product_amount,
         CASE WHEN e.product_id IS NULL THEN p.price WHEN e.value.op <> 'delete' THEN e.value.price END AS list_price
  FROM sold s
  ASOF LEFT JOIN effective e ON e.product_id = s.product_id AND s.operation_time >= e.changed_at
  LEFT JOIN product p ON p.id = s.product_id)
SELECT market_id, COUNT(*) AS lines,
       CAST(SUM((price_with_discount - list_price) * product_amount) AS DECIMAL(38, 4)) AS overcharge
FROM priced WHERE price_with_discount > list_price
GROUP BY market_id
