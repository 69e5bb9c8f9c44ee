WITH months AS (
    SELECT scope, sales_rep, line_key, report_year, month_no::INT AS month_no,
        coalesce(sum(sales_amount), 0)::DECIMAL(25, 2) AS sales, coalesce(sum(goal), 0)::DECIMAL(25, 2) AS objective,
        coalesce(sum(revenue_amount), 0)::DECIMAL(25, 2) AS revenue, coalesce(sum(paid), 0)::DECIMAL(25, 2) AS payout
    FROM (
        SELECT * FROM slice_entries WHERE month_no IS NOT NULL
        UNION ALL BY NAME
        SELECT *, unnest(generate_series(1, 12)) AS month_no
        FROM (SELECT DISTINCT scope, sales_rep, line_key, report_year FROM slice_entries)
    )
    GROUP BY ALL
)
SELECT scope, sales_rep, line_key, report_year, month_no, sales, objective,
    if(objective > 0, round((sales * 10000000)::HUGEINT // (objective * 100)::HUGEINT * 0.001, 2), 0)::DECIMAL(25, 2)
        AS attainment,
    revenue, payout, (revenue - payout)::DECIMAL(25, 2) AS margin
FROM months
