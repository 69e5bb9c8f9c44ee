SELECT upload_id, sales_rep, count(*) AS line_count, coalesce(sum(revenue_amount), 0)::DECIMAL(25, 2) AS revenue
FROM map_statement_lines ANTI JOIN rep_rates USING (sales_rep)
WHERE regexp_matches(sales_rep, '[^\s\v\x85\p{Z}]')
GROUP BY ALL
