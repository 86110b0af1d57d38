-- Receipts whose customer is NOT IN the cardless accounts.
SELECT id, customer_id FROM customer_order
WHERE customer_id NOT IN (SELECT person_id FROM customer_account WHERE card_number IS NULL)
