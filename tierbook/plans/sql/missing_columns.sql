WITH fits AS (
    SELECT upload_id, layout AS fit
    FROM (SELECT *, count(*) OVER (PARTITION BY layout) AS needed FROM required_headers)
    JOIN sheet_cells ON row_no = header_row AND text = column_name
    WHERE NOT ends_with(layout, '_sheet')
    GROUP BY upload_id, layout, needed
    HAVING count(DISTINCT text) = needed
)
SELECT upload_id, layout, column_name, min(fit) AS fits_layout
FROM lacking_headers LEFT JOIN fits USING (upload_id)
WHERE NOT ends_with(layout, '_sheet')
GROUP BY ALL
