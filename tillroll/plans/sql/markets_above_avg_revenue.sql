-- Markets whose revenue in 2021 beats the mean revenue of the markets selling in 2021 (exact comparison).
WITH revenue AS (
    SELECT o.market_id, SUM(d.price_with_discount * d.product_amount) AS revenue
    FROM customer_order o
    JOIN order_details d ON d.customer_order_id = o.id
    WHERE o.operation_time >= TIMESTAMP '2021-01-01 00:00:00' AND o.operation_time < TIMESTAMP '2022-01-01 00:00:00'
    GROUP BY o.market_id
)
SELECT market_id, revenue FROM revenue
WHERE revenue * (SELECT COUNT(*) FROM revenue) > (SELECT SUM(revenue) FROM revenue)
ORDER BY revenue, market_id
