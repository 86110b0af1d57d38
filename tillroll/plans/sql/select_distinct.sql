-- Distinct surname and first-name pairs.
SELECT DISTINCT surname, name FROM person
