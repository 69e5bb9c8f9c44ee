SELECT user_id, false AS sees_all, report_year, line_key, month_no, sales, objective, attainment, revenue, payout, margin
FROM user_access JOIN monthly_performance USING (sales_rep)
WHERE report_year = 2025 AND lower(permission) = 'user'
UNION ALL
SELECT user_id, true, report_year, line_key, month_no, sales, objective, attainment, revenue, payout, margin
FROM user_access CROSS JOIN monthly_performance
WHERE report_year = 2025 AND lower(permission) <> 'user' AND scope IN ('all', 'line')
