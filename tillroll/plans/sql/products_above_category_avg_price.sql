SELECT p.id, c.id AS category_id, c.name AS category, CAST(p.price AS DOUBLE) AS price,
       CAST(sum(p.price) OVER kind AS DOUBLE) / count(*) OVER kind AS category_avg_price
FROM product p JOIN product_category pc ON pc.product_id = p.id JOIN category c ON c.id = pc.category_id
WHERE p.price IS NOT NULL
WINDOW kind AS (PARTITION BY c.id)
QUALIFY p.price * count(*) OVER kind > sum(p.price) OVER kind
