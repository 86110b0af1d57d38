-- Receipt lines left after deleting receipts sold before 2019 and their lines.
SELECT d.customer_order_id, d.product_id, d.price_with_discount, d.product_amount
FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM customer_order o
                  WHERE o.id = d.customer_order_id AND o.operation_time < TIMESTAMP '2019-01-01 00:00:00')
