-- Number of receipts having each number of items.
WITH items AS (
    SELECT o.id, COUNT(d.product_id) AS items_count
    FROM customer_order o
    JOIN order_details d ON d.customer_order_id = o.id
    GROUP BY o.id
)
SELECT items_count, COUNT(*) AS receipts FROM items GROUP BY items_count
