-- Cardless people together with people born in or after 2010, keeping repeats.
SELECT person_id FROM customer_account WHERE card_number IS NULL
UNION ALL
SELECT id FROM person WHERE birth_date >= DATE '2010-01-01'
