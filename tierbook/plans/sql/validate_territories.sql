WITH header_faults AS (
    SELECT upload_id, 1 AS sheet_row, column_name, 'missing_column' AS rule
    FROM lacking_headers
    WHERE layout = 'territory_sheet'
    UNION ALL
    SELECT upload_id, 1, column_name, 'unexpected_column'
    FROM upload_headers ANTI JOIN required_headers USING (layout, column_name)
    WHERE layout = 'territory_sheet' AND column_name <> 'Valid until'
), checked AS (
    SELECT * FROM data_rows ANTI JOIN header_faults USING (upload_id) WHERE layout = 'territory_sheet' AND filled
)
SELECT * FROM header_faults
UNION ALL
SELECT upload_id, row_no + 1, column_name, 'blank'
FROM checked JOIN required_headers USING (layout)
WHERE c[column_name].text IS NULL
UNION ALL
SELECT upload_id, row_no + 1, 'Valid from', 'bad_date'
FROM checked
WHERE regexp_full_match(c['Valid from'].text, '\d{4}-\d\d-\d\d') IS NOT TRUE
UNION ALL
SELECT upload_id, row_no + 1, 'Valid until', 'bad_date'
FROM checked
WHERE NOT regexp_full_match(c['Valid until'].text, '\d{4}-\d\d-\d\d')
UNION ALL
SELECT upload_id, row_no + 1, 'Sales Rep name', 'unknown_rep'
FROM checked ANTI JOIN rep_rates ON sales_rep = c['Sales Rep name'].text
