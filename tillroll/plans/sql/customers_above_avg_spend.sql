-- Card holders born 2000 to 2010 who spent more than the average card holder (exact comparison).
WITH spend AS (
    SELECT o.customer_id, SUM(d.price_with_discount * d.product_amount) AS total
    FROM customer_order o
    JOIN order_details d ON d.customer_order_id = o.id
    JOIN customer_account a ON a.person_id = o.customer_id
    WHERE a.card_number IS NOT NULL
    GROUP BY o.customer_id
)
SELECT p.surname, p.name, CAST(s.total AS DOUBLE) AS total_expenses
FROM spend s
JOIN person p ON p.id = s.customer_id
WHERE p.birth_date BETWEEN DATE '2000-01-01' AND DATE '2010-12-31'
  AND s.total * (SELECT COUNT(*) FROM spend) > (SELECT SUM(total) FROM spend)
ORDER BY s.total, p.surname, p.id
