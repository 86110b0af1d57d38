-- Products plus one new row per inserted change, without a title id.
SELECT id, product_title_id, price FROM product
UNION ALL
SELECT product_id, CAST(NULL AS BIGINT), price
FROM (SELECT DISTINCT change_id, product_id, price FROM product_change WHERE lower(op) = 'insert') AS inserted
