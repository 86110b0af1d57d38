-- Products priced at least twice the cheapest product with the same title id.
WITH lows AS (
    SELECT product_title_id, MIN(price) AS low
    FROM product
    WHERE product_title_id IS NOT NULL
    GROUP BY product_title_id
)
SELECT p.id, p.product_title_id, CAST(p.price AS DOUBLE) AS price
FROM product p
JOIN lows l ON l.product_title_id = p.product_title_id
WHERE p.price >= 2 * l.low
