-- Receipt lines left after deleting cardless accounts, their receipts and those receipts' lines.
WITH gone_receipts AS (
    SELECT o.id FROM customer_order o
    WHERE o.customer_id IN (SELECT person_id FROM customer_account WHERE card_number IS NULL)
)
SELECT d.customer_order_id, d.product_id, d.price_with_discount, d.product_amount
FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM gone_receipts g WHERE g.id = d.customer_order_id)
