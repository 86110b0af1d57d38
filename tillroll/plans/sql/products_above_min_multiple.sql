-- Products priced at least twice the cheapest product, with their titles.
SELECT p.id, t.title AS product, CAST(p.price AS DOUBLE) AS price
FROM product p
JOIN product_title t ON t.id = p.product_title_id
WHERE p.price >= 2 * (SELECT MIN(price) FROM product)
ORDER BY p.price, t.title, p.id
