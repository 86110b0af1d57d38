-- Receipts left after deleting those of cardless customers.
SELECT id, customer_id, market_id, operation_time, loaded_at FROM customer_order
WHERE NOT COALESCE(customer_id IN (SELECT person_id FROM customer_account WHERE card_number IS NULL), FALSE)
