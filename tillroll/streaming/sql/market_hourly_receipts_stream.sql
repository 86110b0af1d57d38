-- Receipts per market and clock hour of sale, counting late receipts (loaded over 24 hours after the sale) apart.
WITH flagged AS (
    SELECT market_id, date_trunc('hour', operation_time) AS window_start,
           epoch_us(loaded_at) - epoch_us(operation_time) > 24 * 3600000000 AS is_late
    FROM customer_order
)
SELECT market_id, window_start, COUNT(*) FILTER (WHERE NOT is_late) AS receipts,
       COUNT(*) FILTER (WHERE is_late) AS late
FROM flagged GROUP BY market_id, window_start
