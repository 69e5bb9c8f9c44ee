-- Each rep's sales and objective by revenue month.
SELECT sales_rep, plan_year, plan_month, count(line_id) AS line_count,
    coalesce(sum(sales_amount), 0)::DECIMAL(25, 2) AS sales, coalesce(sum(revenue_amount), 0)::DECIMAL(25, 2) AS revenue,
    coalesce(sum(objective), 0)::DECIMAL(25, 2) AS objective
FROM (
    SELECT *, year(rev_date)::INT AS plan_year, month(rev_date)::INT AS plan_month FROM master_lines
    UNION ALL BY NAME
    SELECT * FROM rep_objectives
)
WHERE sales_rep IS NOT NULL AND plan_year IS NOT NULL
GROUP BY ALL
