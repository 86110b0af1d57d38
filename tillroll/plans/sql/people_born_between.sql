-- People born from 2000-01-01 to 2010-12-31 inclusive.
SELECT id, surname, name, birth_date FROM person
WHERE birth_date BETWEEN DATE '2000-01-01' AND DATE '2010-12-31'
