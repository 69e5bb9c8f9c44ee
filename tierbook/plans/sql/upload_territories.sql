WITH chosen AS (
    SELECT office_id, arg_max(upload_id, turn) AS upload_id
    FROM dated_uploads ANTI JOIN validate_territories USING (upload_id)
    WHERE layout = 'territory_sheet'
    GROUP BY ALL
)
SELECT office_id, row_number() OVER (PARTITION BY office_id ORDER BY territory_id) AS position, NULL::BIGINT AS upload_id,
    source, customer_field, field_value, sales_rep, valid_from, valid_until
FROM territories ANTI JOIN chosen USING (office_id)
UNION ALL
SELECT office_id, row_number() OVER (PARTITION BY office_id ORDER BY row_no), upload_id, c['Source'].text,
    c['Customer field'].text, c['Data field value'].text, c['Sales Rep name'].text, c['Valid from'].any_date,
    c['Valid until'].any_date
FROM data_rows SEMI JOIN chosen USING (upload_id)
WHERE filled
