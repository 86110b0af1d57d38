SELECT o.market_id, CAST(o.operation_time AS DATE) AS sale_date, count(DISTINCT o.id) AS receipts,
       CAST(sum(d.price_with_discount * d.product_amount) AS DECIMAL(38, 4)) AS revenue
FROM customer_order o JOIN order_details d ON d.customer_order_id = o.id
GROUP BY ALL
