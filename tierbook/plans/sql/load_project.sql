SELECT upload_id, row_no, comm_period,
    trim(regexp_replace(c['Name'].text, '[\s\v\x85\p{Z}]+', ' ', 'g'), ' ') AS sales_rep,
    c['Company'].text AS company, c['Date'].slash_date AS rev_date, c['Document Number'].text AS document_number,
    c['Customer:Project'].text AS customer_project, c['Item: Name'].text AS item_name,
    c['Description'].text AS description, c['Quantity'].money AS quantity, c['Total'].money AS total,
    try_cast(round(c['Commission %'].rate * 0.01, 6) AS DECIMAL(9, 6)) AS commission_rate,
    c['Formula'].money AS formula, c['Ship To'].text AS ship_to
FROM data_rows ANTI JOIN misdated_projects USING (upload_id)
WHERE layout = 'project' AND c['Name'].text IS NOT NULL
