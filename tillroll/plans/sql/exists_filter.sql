-- Receipts with at least one line of product 1.
SELECT o.id, o.market_id FROM customer_order o
WHERE EXISTS (SELECT 1 FROM order_details d WHERE d.customer_order_id = o.id AND d.product_id = 1)
