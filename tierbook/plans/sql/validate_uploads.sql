WITH counted AS (SELECT upload_id, count(*) AS lines FROM apply_corrections GROUP BY ALL)
SELECT upload_id, layout,
    CASE
        WHEN NOT complete THEN 'missing_columns'
        WHEN upload_id IN (SELECT upload_id FROM misdated_projects) THEN 'bad_date'
        WHEN lines IS NULL THEN 'empty'
        WHEN upload_id IN (
            SELECT upload_id
            FROM (SELECT * FROM map_statement_lines UNION ALL BY NAME SELECT * FROM apply_corrections)
            ANTI JOIN rep_rates USING (sales_rep)
            WHERE regexp_matches(sales_rep, '[^\s\v\x85\p{Z}]')
        ) THEN 'unknown_rep'
        WHEN upload_id IN (
            SELECT upload_id
            FROM apply_corrections JOIN uploads USING (upload_id)
            WHERE (regexp_matches(sales_rep, '[^\s\v\x85\p{Z}]') IS NOT TRUE AND layout <> 'direct')
                OR (rev_date IS NULL AND layout NOT IN ('direct', 'tracing'))
                OR regexp_matches(product_line, '[^\s\v\x85\p{Z}]') IS NOT TRUE
                OR regexp_matches(customer_key, '[^\s\v\x85\p{Z}]') IS NOT TRUE
                OR sales_amount IS NULL OR revenue_amount IS NULL
        ) THEN 'blank_cells'
        WHEN NOT confirmed AND upload_id IN (
            SELECT upload_id
            FROM apply_corrections AS line
            SEMI JOIN master_lines AS kept ON kept.office_id = line.office_id AND kept.source = line.source
                AND last_day(kept.rev_date) = last_day(line.rev_date)
        ) THEN 'needs_confirmation'
        ELSE 'accepted'
    END AS status,
    coalesce(lines, 0) AS line_count
FROM dated_uploads LEFT JOIN counted USING (upload_id)
WHERE NOT ends_with(layout, '_sheet')
