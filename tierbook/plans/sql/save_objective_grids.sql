WITH chosen AS (
    SELECT office_id, period_year AS plan_year, arg_max(upload_id, turn) AS upload_id
    FROM dated_uploads
    WHERE layout = 'objective_sheet' AND complete AND period_year IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT ON (upload_id, [c[header].text FOR header IN headers])
        office_id, plan_year, upload_id, c, c['Product line'].text AS product_line, c['Sales Rep name'].text AS sales_rep
    FROM data_rows
    JOIN chosen USING (office_id, upload_id)
    JOIN (SELECT layout, list(column_name) AS headers FROM required_headers GROUP BY ALL) USING (layout)
    WHERE filled AND c['Sales Rep name'].text IS DISTINCT FROM 'Sub-Total'
)
SELECT 'objective' AS kind, office_id, plan_year, plan_month, product_line, sales_rep,
    c[monthname(make_date(2000, plan_month, 1))].money AS amount, upload_id
FROM (SELECT *, unnest(generate_series(1, 12))::INT AS plan_month FROM grid)
WHERE amount IS NOT NULL
UNION ALL
SELECT 'threshold', office_id, plan_year, NULL, product_line, sales_rep, c['Commission tier threshold'].money, upload_id
FROM grid
UNION ALL
SELECT 'objective', office_id, plan_year, plan_month, product_line, sales_rep, objective, NULL
FROM rep_objectives ANTI JOIN chosen USING (office_id, plan_year)
UNION ALL
SELECT 'threshold', office_id, plan_year, NULL, product_line, sales_rep, threshold, NULL
FROM tier_thresholds ANTI JOIN chosen USING (office_id, plan_year)
