WITH entries AS (
    SELECT row_number() OVER (ORDER BY row_no) AS position, upload_id, c['Service Lines'].text AS service_line,
        c['Product Lines'].text AS product_line
    FROM data_rows
    WHERE filled
        AND upload_id = (SELECT arg_max(upload_id, turn) FROM dated_uploads WHERE layout = 'service_sheet' AND complete)
)
SELECT *, service_line IS NOT NULL AND position = max(position) OVER (PARTITION BY service_line) AS is_effective,
    (SELECT last(product_line ORDER BY map_id) FROM service_map WHERE service_line = entries.service_line) AS previous_line
FROM entries
