SELECT o.market_id, c.id AS category_id, CAST(year(o.operation_time) AS INTEGER) AS year,
       GROUPING(o.market_id) = 1 AS all_markets, GROUPING(c.id) = 1 AS all_categories,
       GROUPING(year(o.operation_time)) = 1 AS all_years,
       COUNT(DISTINCT o.id) AS receipts, CAST(SUM(d.product_amount) AS BIGINT) AS units,
       CAST(SUM(d.price_with_discount * d.product_amount) AS DECIMAL(38, 4)) AS revenue
FROM order_details d
JOIN customer_order o ON o.id = d.customer_order_id
LEFT JOIN product_category pc ON pc.product_id = d.product_id
LEFT JOIN category c ON c.id = pc.category_id
GROUP BY CUBE (o.market_id, c.id, year(o.operation_time))
HAVING COUNT(*) > 0
