-- The product table after applying each product's latest change (by changed_at, then change_id).
WITH changes AS (
    SELECT DISTINCT change_id, product_id, lower(op) AS op, product_title_id, price, changed_at
    FROM product_change
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM changes
),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT p.id, p.product_title_id, p.price FROM product p
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.product_id = p.id)
UNION ALL
SELECT product_id, product_title_id, price FROM latest WHERE op <> 'delete'
