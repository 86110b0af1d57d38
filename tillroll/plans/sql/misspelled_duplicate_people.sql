-- damerau_levenshtein counts letters added, left out, replaced and neighbours swapped
WITH p AS (SELECT id, lower(trim(surname, ' ')) AS s, lower(trim(name, ' ')) AS n, CAST(birth_date AS VARCHAR) AS b FROM person
           WHERE surname IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL)
SELECT a.id AS person_id, z.id AS other_id, 'surname' AS field FROM p a JOIN p z ON a.n = z.n AND a.b = z.b AND a.id < z.id
WHERE damerau_levenshtein(a.s, z.s) = 1
UNION ALL
SELECT a.id, z.id, 'name' FROM p a JOIN p z ON a.s = z.s AND a.b = z.b AND a.id < z.id WHERE damerau_levenshtein(a.n, z.n) = 1
UNION ALL
SELECT a.id, z.id, 'birth_date' FROM p a JOIN p z ON a.s = z.s AND a.n = z.n AND a.id < z.id WHERE damerau_levenshtein(a.b, z.b) = 1
