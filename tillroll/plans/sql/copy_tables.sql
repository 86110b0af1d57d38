-- Rows of every table of the set, as copied.
SELECT 'market' AS table_name, COUNT(*) AS rows_copied FROM market
UNION ALL SELECT 'product_title', COUNT(*) FROM product_title
UNION ALL SELECT 'product', COUNT(*) FROM product
UNION ALL SELECT 'person', COUNT(*) FROM person
UNION ALL SELECT 'customer_account', COUNT(*) FROM customer_account
UNION ALL SELECT 'customer_order', COUNT(*) FROM customer_order
UNION ALL SELECT 'order_details', COUNT(*) FROM order_details
UNION ALL SELECT 'product_change', COUNT(*) FROM product_change
UNION ALL SELECT 'export_line', COUNT(*) FROM export_line
