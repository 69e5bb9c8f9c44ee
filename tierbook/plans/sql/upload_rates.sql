WITH chosen AS (
    SELECT office_id, arg_max(upload_id, turn) AS upload_id
    FROM dated_uploads ANTI JOIN validate_rates USING (upload_id)
    WHERE layout = 'rate_sheet'
    GROUP BY ALL
)
SELECT office_id, row_number() OVER (PARTITION BY office_id ORDER BY rate_id) AS position, NULL::BIGINT AS upload_id,
    sales_rep, rep_category, tier1_rate, tier2_rate
FROM rep_rates ANTI JOIN chosen USING (office_id)
UNION ALL
SELECT office_id, row_number() OVER (PARTITION BY office_id ORDER BY row_no), upload_id, c['Sales Rep Name'].text,
    c['Rep Category'].text, round(c['Commission tier 1 rate'].number, 6)::DECIMAL(9, 6),
    round(c['Commission tier 2 rate'].number, 6)::DECIMAL(9, 6)
FROM data_rows SEMI JOIN chosen USING (upload_id)
WHERE filled
