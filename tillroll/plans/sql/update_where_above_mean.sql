-- Products with prices strictly above the exact mean price lowered by 1.
SELECT id, product_title_id,
       CAST(CASE WHEN price * (SELECT COUNT(price) FROM product) > (SELECT SUM(price) FROM product)
                 THEN price - 1 ELSE price END AS DECIMAL(18, 4)) AS price
FROM product
