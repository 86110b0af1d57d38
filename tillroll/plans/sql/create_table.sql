-- The product table under its declared schema.
SELECT CAST(id AS BIGINT) AS id, CAST(product_title_id AS BIGINT) AS product_title_id,
       CAST(price AS DECIMAL(18, 4)) AS price
FROM product
