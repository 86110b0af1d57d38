-- Per market and sale date: receipts loaded more than 24 hours after the sale, and the longest delay.
SELECT market_id, CAST(operation_time AS DATE) AS sale_date, COUNT(*) AS late,
       MAX(epoch_us(loaded_at) - epoch_us(operation_time)) / 3600000000.0 AS max_delay_hours
FROM customer_order
WHERE epoch_us(loaded_at) - epoch_us(operation_time) > 24 * 3600000000
GROUP BY market_id, CAST(operation_time AS DATE)
