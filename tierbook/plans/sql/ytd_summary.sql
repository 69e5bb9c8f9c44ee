SELECT scope, sales_rep, line_key, report_year, coalesce(sum(sales_amount), 0)::DECIMAL(25, 2) AS sales,
    coalesce(sum(revenue_amount), 0)::DECIMAL(25, 2) AS revenue, coalesce(sum(paid), 0)::DECIMAL(25, 2) AS payout,
    (revenue - payout)::DECIMAL(25, 2) AS margin
FROM slice_entries
WHERE goal IS NULL
GROUP BY scope, sales_rep, line_key, report_year
