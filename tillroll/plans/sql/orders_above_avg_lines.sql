-- Receipts of 2021 with more items than the average receipt of all time (exact comparison).
WITH items AS (
    SELECT o.id AS order_id, o.operation_time, COUNT(d.product_id) AS items_count
    FROM customer_order o
    JOIN order_details d ON d.customer_order_id = o.id
    GROUP BY o.id, o.operation_time
)
SELECT order_id, items_count
FROM items
WHERE operation_time >= TIMESTAMP '2021-01-01 00:00:00'
  AND operation_time < TIMESTAMP '2022-01-01 00:00:00'
  AND items_count * (SELECT COUNT(*) FROM items) > (SELECT SUM(items_count) FROM items)
ORDER BY items_count, order_id
