-- Receipts left after deleting those with customer_id below 100.
SELECT id, customer_id, market_id, operation_time, loaded_at FROM customer_order
WHERE NOT COALESCE(customer_id < 100, FALSE)
