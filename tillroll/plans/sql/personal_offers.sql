WITH basket AS (
  SELECT DISTINCT o.id AS order_id, o.customer_id, d.product_id
  FROM order_details d JOIN customer_order o ON o.id = d.customer_order_id WHERE d.product_id IS NOT NULL),
held AS (SELECT product_id, COUNT(*) AS n FROM basket GROUP BY product_id),
companion AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS baskets
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
  QUALIFY ROW_NUMBER() OVER (PARTITION BY a.product_id ORDER BY baskets DESC, companion_id) <= 5),
lifted AS (
  SELECT t.product_id, t.companion_id,
         (t.baskets / p.n) / (c.n / (SELECT COUNT(DISTINCT order_id) FROM basket)) AS lift
  FROM companion t JOIN held p ON p.product_id = t.product_id JOIN held c ON c.product_id = t.companion_id),
own AS (
  SELECT DISTINCT customer_id AS person_id, product_id FROM basket
  WHERE customer_id IN (SELECT person_id FROM customer_account WHERE card_number IS NOT NULL)),
scored AS (
  SELECT own.person_id, l.companion_id AS product_id, ROUND(SUM(l.lift), 6) AS score
  FROM own JOIN lifted l ON l.product_id = own.product_id GROUP BY ALL)
SELECT person_id, CAST(ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM scored s
WHERE EXISTS (SELECT 1 FROM product p WHERE p.id = s.product_id)
  AND NOT EXISTS (SELECT 1 FROM own WHERE own.person_id = s.person_id AND own.product_id = s.product_id)
QUALIFY rank <= 5
