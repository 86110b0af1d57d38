-- Receipts whose non-null customer has no account.
SELECT o.id, o.customer_id FROM customer_order o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_account a WHERE a.person_id = o.customer_id)
