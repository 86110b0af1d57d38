-- Markets whose share of receipts loaded more than 24 hours after the sale is above the chain-wide share.
WITH per_market AS (
    SELECT market_id, COUNT(*) AS receipts,
           COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(operation_time) > 24 * 3600000000) AS late
    FROM customer_order GROUP BY market_id
)
SELECT market_id, receipts, late, late / receipts AS late_share
FROM per_market
WHERE late * (SELECT SUM(receipts) FROM per_market) > (SELECT SUM(late) FROM per_market) * receipts
ORDER BY late / receipts, market_id
