WITH figures AS (
    SELECT scope, sales_rep, line_key, report_year, month_no, unnest([1, 2, 3, 4, 5, 6]) AS position,
        unnest(['Sales Actual', 'Sales Objective', '% to Objective', 'Revenue Actual', 'Commission Payout',
            'Agency Margin']) AS metric,
        unnest([sales, objective, attainment, revenue, payout, margin]) AS figure
    FROM monthly_performance
), texts AS (
    SELECT *, if(position = 3, figure || '%',
        format('${}{:,}{}', if(figure < 0, '-', ''), trunc(abs(figure))::BIGINT, right(figure::VARCHAR, 3))) AS text
    FROM figures
)
SELECT scope, sales_rep, line_key, report_year, position, metric,
    any_value(text) FILTER (month_no = 1) AS january,
    any_value(text) FILTER (month_no = 2) AS february,
    any_value(text) FILTER (month_no = 3) AS march,
    any_value(text) FILTER (month_no = 4) AS april,
    any_value(text) FILTER (month_no = 5) AS may,
    any_value(text) FILTER (month_no = 6) AS june,
    any_value(text) FILTER (month_no = 7) AS july,
    any_value(text) FILTER (month_no = 8) AS august,
    any_value(text) FILTER (month_no = 9) AS september,
    any_value(text) FILTER (month_no = 10) AS october,
    any_value(text) FILTER (month_no = 11) AS november,
    any_value(text) FILTER (month_no = 12) AS december
FROM texts
GROUP BY ALL
