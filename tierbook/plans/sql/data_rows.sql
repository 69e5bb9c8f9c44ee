-- The rows below the header in complete uploads; `c` maps each header to its cell.
SELECT upload_id, row_no, layout, office_id, comm_period, chosen_rev_date, cells, c,
    len([cell FOR cell IN cells IF cell IS NOT NULL]) > 0 AS filled
FROM dated_uploads
JOIN (SELECT DISTINCT layout, header_row FROM required_headers) USING (layout)
JOIN trimmed_rows USING (upload_id)
LEFT JOIN (
    SELECT upload_id, row_no, map_from_entries(list((column_name, cell))) AS c
    FROM sheet_cells AS cell JOIN upload_headers USING (upload_id, place)
    GROUP BY ALL
) USING (upload_id, row_no)
WHERE complete AND row_no > header_row
