-- Markets whose share of receipts made by card holders is below the chain-wide share (exact comparison).
WITH flagged AS (
    SELECT o.market_id,
           CASE WHEN o.customer_id IN (SELECT person_id FROM customer_account WHERE card_number IS NOT NULL)
                THEN 1 END AS card
    FROM customer_order o
),
per_market AS (
    SELECT market_id, COUNT(*) AS receipts, COUNT(card) AS card_receipts FROM flagged GROUP BY market_id
)
SELECT market_id, receipts, card_receipts, card_receipts / receipts AS card_share
FROM per_market
WHERE card_receipts * (SELECT SUM(receipts) FROM per_market) < (SELECT SUM(card_receipts) FROM per_market) * receipts
ORDER BY card_receipts / receipts, market_id
