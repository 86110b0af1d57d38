-- Lowest, mean and highest list price and the number of priced products.
SELECT CAST(MIN(price) AS DOUBLE) AS min_price, CAST(AVG(price) AS DOUBLE) AS avg_price,
       CAST(MAX(price) AS DOUBLE) AS max_price, COUNT(price) AS priced
FROM product
