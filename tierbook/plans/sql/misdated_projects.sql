-- The project uploads in which a named row has an unreadable date.
SELECT DISTINCT upload_id
FROM data_rows
WHERE layout = 'project' AND c['Name'].text IS NOT NULL AND c['Date'].text IS NOT NULL AND c['Date'].slash_date IS NULL
