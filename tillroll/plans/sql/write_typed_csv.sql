-- The product table as read back from the typed layout: prices as doubles.
SELECT id, product_title_id, CAST(price AS DOUBLE) AS price FROM product
