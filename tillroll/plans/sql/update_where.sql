-- Products with prices below 1 raised by 1.
SELECT id, product_title_id, CAST(CASE WHEN price < 1 THEN price + 1 ELSE price END AS DECIMAL(18, 4)) AS price
FROM product
