-- The five products with the highest revenue in each market, ties by smaller product id.
WITH revenue AS (
    SELECT o.market_id, d.product_id, SUM(d.price_with_discount * d.product_amount) AS revenue
    FROM order_details d
    JOIN customer_order o ON o.id = d.customer_order_id
    WHERE d.product_id IS NOT NULL
    GROUP BY o.market_id, d.product_id
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY market_id ORDER BY revenue DESC, product_id) AS rank
    FROM revenue
)
SELECT market_id, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM ranked WHERE rank <= 5
