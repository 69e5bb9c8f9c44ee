-- The leftmost place of each header in an upload's header row.
SELECT upload_id, layout, header_row, text AS column_name, min(place) AS place
FROM uploads
JOIN (SELECT DISTINCT layout, header_row FROM required_headers) USING (layout)
JOIN sheet_cells USING (upload_id)
WHERE row_no = header_row
GROUP BY ALL
