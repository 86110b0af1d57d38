-- Violations of every declared primary and foreign key.
SELECT 'market.id' AS constraint_name, 'primary' AS kind,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT id, COUNT(*) AS n FROM market GROUP BY id) g
        WHERE n > 1 OR id IS NULL) AS violations
UNION ALL
SELECT 'product_title.id' AS constraint_name, 'primary' AS kind,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT id, COUNT(*) AS n FROM product_title GROUP BY id) g
        WHERE n > 1 OR id IS NULL) AS violations
UNION ALL
SELECT 'product.id' AS constraint_name, 'primary' AS kind,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT id, COUNT(*) AS n FROM product GROUP BY id) g
        WHERE n > 1 OR id IS NULL) AS violations
UNION ALL
SELECT 'person.id' AS constraint_name, 'primary' AS kind,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT id, COUNT(*) AS n FROM person GROUP BY id) g
        WHERE n > 1 OR id IS NULL) AS violations
UNION ALL
SELECT 'customer_account.person_id' AS constraint_name, 'primary' AS kind,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT person_id, COUNT(*) AS n FROM customer_account GROUP BY person_id) g
        WHERE n > 1 OR person_id IS NULL) AS violations
UNION ALL
SELECT 'customer_order.id' AS constraint_name, 'primary' AS kind,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT id, COUNT(*) AS n FROM customer_order GROUP BY id) g
        WHERE n > 1 OR id IS NULL) AS violations
UNION ALL
SELECT 'product.product_title_id -> product_title.id', 'foreign', COUNT(*) FROM product c
WHERE c.product_title_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_title p WHERE p.id = c.product_title_id)
UNION ALL
SELECT 'customer_account.person_id -> person.id', 'foreign', COUNT(*) FROM customer_account c
WHERE c.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person p WHERE p.id = c.person_id)
UNION ALL
SELECT 'customer_order.customer_id -> customer_account.person_id', 'foreign', COUNT(*) FROM customer_order c
WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_account p WHERE p.person_id = c.customer_id)
UNION ALL
SELECT 'customer_order.market_id -> market.id', 'foreign', COUNT(*) FROM customer_order c
WHERE c.market_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM market p WHERE p.id = c.market_id)
UNION ALL
SELECT 'order_details.customer_order_id -> customer_order.id', 'foreign', COUNT(*) FROM order_details c
WHERE c.customer_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_order p WHERE p.id = c.customer_order_id)
UNION ALL
SELECT 'order_details.product_id -> product.id', 'foreign', COUNT(*) FROM order_details c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.id = c.product_id)
