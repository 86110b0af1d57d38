-- Card holders who never bought anything.
SELECT a.person_id, a.card_number FROM customer_account a
WHERE a.card_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_order o WHERE o.customer_id = a.person_id)
