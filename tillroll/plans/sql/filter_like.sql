-- Titles starting with "red" and not containing "water", ignoring case.
SELECT id, title FROM product_title WHERE title ILIKE 'red%' AND NOT title ILIKE '%water%'
