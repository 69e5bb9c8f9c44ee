SELECT layout, column_name, count(DISTINCT upload_id) AS upload_count, count(*) AS cell_count,
    count(*) - count(text) AS blank_count, count(money) AS money_count, count(any_date) AS date_count,
    coalesce(max(length(text)), 0)::INT AS max_length
FROM upload_headers JOIN statement_rows USING (upload_id) LEFT JOIN sheet_cells USING (upload_id, row_no, place)
WHERE row_no > header_row
GROUP BY ALL
