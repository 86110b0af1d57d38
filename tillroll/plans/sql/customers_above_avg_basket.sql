-- Card holders whose mean receipt total beats the mean receipt total of all card holders (exact comparison).
WITH receipts AS (
    SELECT o.id, o.customer_id, SUM(d.price_with_discount * d.product_amount) AS spend
    FROM customer_order o
    JOIN order_details d ON d.customer_order_id = o.id
    WHERE o.customer_id IN (SELECT person_id FROM customer_account WHERE card_number IS NOT NULL)
    GROUP BY o.id, o.customer_id
),
per_customer AS (
    SELECT customer_id, COUNT(*) AS receipts, SUM(spend) AS spend FROM receipts GROUP BY customer_id
)
SELECT customer_id, receipts, CAST(spend / receipts AS DOUBLE) AS avg_basket
FROM per_customer
WHERE spend * (SELECT COUNT(*) FROM receipts) > receipts * (SELECT SUM(spend) FROM receipts)
ORDER BY spend / receipts, customer_id
