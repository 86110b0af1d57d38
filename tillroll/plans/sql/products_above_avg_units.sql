-- Catalogue products sold in more units than the mean catalogue product, unsold products counting 0.
WITH units AS (
    SELECT p.id AS product_id, CAST(COALESCE(SUM(d.product_amount), 0) AS BIGINT) AS units
    FROM product p
    LEFT JOIN order_details d ON d.product_id = p.id
    GROUP BY p.id
)
SELECT product_id, units FROM units
WHERE units * (SELECT COUNT(*) FROM units) > (SELECT SUM(units) FROM units)
ORDER BY units, product_id
