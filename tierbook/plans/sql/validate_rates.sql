WITH checked AS (
    SELECT upload_id, row_no + 1 AS sheet_row, column_name, c[column_name].text AS text, c[column_name].number AS number
    FROM data_rows JOIN required_headers USING (layout)
    WHERE layout = 'rate_sheet' AND filled
)
SELECT upload_id, sheet_row, column_name,
    CASE
        WHEN text IS NULL THEN 'blank'
        WHEN column_name <> 'Sales Rep Name' THEN if(number BETWEEN 0 AND 100, NULL, 'bad_rate')
        WHEN row_number() OVER (PARTITION BY upload_id, column_name, text ORDER BY sheet_row) > 1 THEN 'repeated'
    END AS rule
FROM checked
QUALIFY rule IS NOT NULL
UNION ALL
SELECT upload_id, 1, column_name, 'missing_column' FROM lacking_headers WHERE layout = 'rate_sheet'
