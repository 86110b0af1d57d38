-- (surname, name, birth_date) values held by more than one person; rows with a null are ignored.
SELECT surname, name, birth_date, COUNT(*) AS n
FROM person
WHERE surname IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL
GROUP BY surname, name, birth_date
HAVING COUNT(*) > 1
