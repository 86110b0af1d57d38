-- Receipts with no matching cardless account.
SELECT o.id, o.customer_id FROM customer_order o
WHERE NOT EXISTS (SELECT 1 FROM customer_account a WHERE a.card_number IS NULL AND a.person_id = o.customer_id)
