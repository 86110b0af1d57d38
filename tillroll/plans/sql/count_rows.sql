-- Number of receipt lines.
SELECT COUNT(*) AS rows FROM order_details
