-- Row counts of the receipt lines and of the parsed export records; names agree, types do not (decimal against double).
WITH headers AS (
    SELECT file_name,
           MAX(CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') END) AS names,
           MAX(CASE WHEN line_no = 2 THEN line END) AS types
    FROM export_line WHERE line_no <= 2 GROUP BY file_name
),
accepted_files AS (
    SELECT file_name FROM headers
    WHERE names = 'customer_order_id,product_id,price_with_discount,product_amount'
      AND types = 'INTEGER,INTEGER,DOUBLE,INTEGER'
),
split_lines AS (
    SELECT e.file_name, e.line_no, string_split(e.line, ',') AS f
    FROM export_line e JOIN accepted_files a ON a.file_name = e.file_name
    WHERE e.line_no > 2 AND e.line <> ''
),
fields AS (
    SELECT file_name, line_no, len(f) AS nf,
           NULLIF(trim(f[1], ' '), '') AS a, NULLIF(trim(f[2], ' '), '') AS b,
           NULLIF(trim(f[3], ' '), '') AS c, NULLIF(trim(f[4], ' '), '') AS d
    FROM split_lines
),
records AS (
    SELECT file_name, line_no, TRY_CAST(a AS BIGINT) AS customer_order_id, TRY_CAST(b AS BIGINT) AS product_id,
           TRY_CAST(c AS DECIMAL(18, 4)) AS price_with_discount, TRY_CAST(d AS INTEGER) AS product_amount
    FROM fields
    WHERE nf = 4
      AND (a IS NULL OR (regexp_full_match(a, '-?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL))
      AND (b IS NULL OR (regexp_full_match(b, '-?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL))
      AND (c IS NULL OR (regexp_full_match(c, '[0-9]+(\.[0-9]{0,4})?') AND TRY_CAST(c AS DECIMAL(18, 4)) IS NOT NULL))
      AND (d IS NULL OR (regexp_full_match(d, '-?[0-9]+') AND TRY_CAST(d AS INTEGER) IS NOT NULL))
)
SELECT (SELECT COUNT(*) FROM order_details) AS left_rows, (SELECT COUNT(*) FROM records) AS right_rows,
       TRUE AS same_names, FALSE AS same_types
