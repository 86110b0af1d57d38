-- Receipts without loaded_at.
SELECT id, customer_id, market_id, operation_time FROM customer_order
