WITH versions AS (
    SELECT upload_id, lag(upload_id) OVER (PARTITION BY office_id, layout, file_name, comm_period ORDER BY turn) AS previous_id
    FROM dated_uploads SEMI JOIN map_statement_lines USING (upload_id)
    QUALIFY previous_id IS NOT NULL
)
SELECT compared.upload_id, previous_id, customer_key, rev_date, sales_amount, revenue_amount,
    count(*) FILTER (side = previous_id) AS lines_before, count(*) FILTER (side <> previous_id) AS lines_after
FROM (SELECT *, unnest([upload_id, previous_id]) AS side FROM versions) AS compared
JOIN map_statement_lines AS line ON line.upload_id = side
GROUP BY ALL
HAVING lines_before <> lines_after
