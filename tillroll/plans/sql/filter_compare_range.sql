-- Products priced from 10 up to but excluding 20.
SELECT id, product_title_id, price FROM product WHERE price >= 10 AND price < 20
