-- Receipts of markets 1, 2 and 3 whose customer is not customer 1 (anonymous receipts never qualify).
SELECT id, customer_id, market_id, operation_time
FROM customer_order
WHERE market_id IN (1, 2, 3) AND customer_id NOT IN (1)
