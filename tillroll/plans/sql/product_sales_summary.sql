-- Per product: lines sold, units and exact revenue, zero when unsold.
SELECT p.id AS product_id, COUNT(d.product_id) AS lines,
       CAST(COALESCE(SUM(d.product_amount), 0) AS BIGINT) AS units,
       COALESCE(SUM(d.price_with_discount * d.product_amount), 0) AS revenue
FROM product p
LEFT JOIN order_details d ON d.product_id = p.id
GROUP BY p.id
