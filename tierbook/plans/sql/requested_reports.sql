WITH requests (request_no, asked_year, asked_rep, asked_line) AS (
    VALUES (1, 2025, NULL, NULL), (2, 2025, 'House Account', NULL), (3, 2024, NULL, 'décor'),
        (4, 2026, 'House Account', 'storage')
), months AS (
    SELECT request_no, month_no, sales, objective, revenue, payout
    FROM requests JOIN monthly_performance
        ON report_year = asked_year AND sales_rep IS NOT DISTINCT FROM asked_rep
        AND line_key IS NOT DISTINCT FROM asked_line
    UNION ALL
    SELECT request_no, unnest(generate_series(1, 12))::INT, 0, 0, 0, 0 FROM requests
), summed AS (
    SELECT request_no, month_no, sum(sales)::DECIMAL(25, 2) AS sales, sum(objective)::DECIMAL(25, 2) AS objective,
        sum(revenue)::DECIMAL(25, 2) AS revenue, sum(payout)::DECIMAL(25, 2) AS payout
    FROM months
    GROUP BY GROUPING SETS ((request_no, month_no), (request_no))
)
SELECT request_no, month_no, sales, objective,
    if(objective > 0, round((sales * 10000000)::HUGEINT // (objective * 100)::HUGEINT * 0.001, 2), 0)::DECIMAL(25, 2)
        AS attainment,
    revenue, payout, (revenue - payout)::DECIMAL(25, 2) AS margin
FROM summed
