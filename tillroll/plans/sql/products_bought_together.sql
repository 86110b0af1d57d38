WITH basket AS (
  SELECT DISTINCT d.customer_order_id AS order_id, d.product_id
  FROM order_details d JOIN customer_order o ON o.id = d.customer_order_id WHERE d.product_id IS NOT NULL),
held AS (SELECT product_id, COUNT(*) AS n FROM basket GROUP BY product_id),
pair AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS baskets
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY baskets DESC, companion_id) AS rank FROM pair)
SELECT r.product_id, CAST(r.rank AS INTEGER) AS rank, r.companion_id, r.baskets, r.baskets / p.n AS confidence,
       (r.baskets / p.n) / (c.n / (SELECT COUNT(DISTINCT order_id) FROM basket)) AS lift
FROM ranked r JOIN held p ON p.product_id = r.product_id JOIN held c ON c.product_id = r.companion_id
WHERE r.rank <= 5
