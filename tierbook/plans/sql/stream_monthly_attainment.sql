SELECT sales_rep, printf('%d-%02d', plan_year, plan_month) AS rev_period, line_count, sales, revenue, objective,
    if(objective > 0, round((sales * 10000000)::HUGEINT // (objective * 100)::HUGEINT * 0.001, 2), 0)::DECIMAL(25, 2)
        AS attainment
FROM rep_months
WHERE line_count > 0
