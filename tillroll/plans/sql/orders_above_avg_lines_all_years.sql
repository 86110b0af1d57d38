-- Receipts of any year with more items than the all-time average receipt, with their year.
WITH items AS (
    SELECT o.id AS order_id, o.operation_time, COUNT(d.product_id) AS items_count
    FROM customer_order o
    JOIN order_details d ON d.customer_order_id = o.id
    GROUP BY o.id, o.operation_time
)
SELECT order_id, CAST(year(operation_time) AS INTEGER) AS year, items_count
FROM items
WHERE items_count * (SELECT COUNT(*) FROM items) > (SELECT SUM(items_count) FROM items)
