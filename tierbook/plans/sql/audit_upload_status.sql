WITH ticks AS (
    SELECT DISTINCT lower(product_line) AS line_key, month(strptime(month_name, '%B'))::INT AS month_no, tick
    FROM (UNPIVOT upload_status ON COLUMNS(* EXCLUDE (product_line)) INTO NAME month_name VALUE tick)
    WHERE tick AND product_line IS NOT NULL
), loaded AS (
    SELECT line_key, rev_month AS month_no, count(*) AS lines
    FROM priced_lines
    WHERE rev_year = (SELECT max(rev_year) FROM priced_lines)
    GROUP BY ALL
)
SELECT line_key, month_no, tick IS TRUE AS ticked, coalesce(lines, 0) AS line_count
FROM ticks FULL JOIN loaded USING (line_key, month_no)
WHERE tick IS NULL OR lines IS NULL
