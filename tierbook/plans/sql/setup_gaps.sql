SELECT sales_rep, line_key, comm_year,
    (SELECT count(*) FROM rep_rates WHERE sales_rep = sold.sales_rep) AS rate_rows,
    (SELECT count(threshold) FROM tier_thresholds
        WHERE lower(sales_rep) = rep_key AND lower(product_line) = line_key AND plan_year = comm_year) AS threshold_rows,
    (SELECT count(DISTINCT plan_month) FROM rep_objectives
        WHERE sales_rep = sold.sales_rep AND lower(product_line) = line_key AND plan_year = comm_year
    )::INT AS objective_months,
    sales, revenue
FROM (
    SELECT sales_rep, rep_key, line_key, comm_year, coalesce(sum(sales_amount), 0)::DECIMAL(25, 2) AS sales,
        coalesce(sum(revenue_amount), 0)::DECIMAL(25, 2) AS revenue
    FROM priced_lines
    WHERE sales_rep IS NOT NULL
    GROUP BY ALL
) AS sold
WHERE rate_rows <> 1 OR threshold_rows <> 1 OR objective_months <> 12
