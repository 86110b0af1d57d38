WITH known AS (
  SELECT a.person_id, MIN(a.person_id) OVER (PARTITION BY lower(trim(surname)), lower(trim(name)), birth_date) AS survivor
  FROM customer_account a JOIN person p ON p.id = a.person_id
  WHERE surname IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL),
account AS (
  SELECT a.person_id, a.card_number, coalesce(k.survivor, a.person_id) AS survivor
  FROM customer_account a LEFT JOIN known k ON k.person_id = a.person_id),
receipt AS (
  SELECT a.survivor, COUNT(*) AS n FROM customer_order o JOIN account a ON a.person_id = o.customer_id GROUP BY a.survivor)
SELECT a.survivor AS person_id, arg_min(card_number, a.person_id) FILTER (WHERE card_number IS NOT NULL) AS card_number,
       COUNT(*) AS accounts, coalesce(MAX(r.n), 0) AS receipts
FROM account a LEFT JOIN receipt r ON r.survivor = a.survivor
GROUP BY a.survivor
