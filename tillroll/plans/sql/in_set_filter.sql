-- Receipts of customers whose account has no card.
SELECT id, customer_id FROM customer_order
WHERE customer_id IN (SELECT person_id FROM customer_account WHERE card_number IS NULL)
