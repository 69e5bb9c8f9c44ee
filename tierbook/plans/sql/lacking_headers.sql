-- The required headers that an upload doesn't have.
SELECT upload_id, layout, column_name FROM uploads JOIN required_headers USING (layout)
EXCEPT
SELECT upload_id, layout, column_name FROM upload_headers
