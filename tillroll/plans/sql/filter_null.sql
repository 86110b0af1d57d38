-- Anonymous receipts.
SELECT id, market_id, operation_time FROM customer_order WHERE customer_id IS NULL
