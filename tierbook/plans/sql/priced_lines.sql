-- The stored lines with their periods, rates and both commission amounts.
SELECT *, 'master_' || source || '_sales' AS data_source, lower(sales_rep) AS rep_key, lower(product_line) AS line_key,
    comm_period[:4]::INT AS comm_year, comm_period[6:]::INT AS comm_month,
    year(rev_date)::INT AS rev_year, month(rev_date)::INT AS rev_month,
    round(revenue_amount::DECIMAL(25, 2) * tier1_rate, 2)::DECIMAL(15, 2) AS tier1_amount,
    round(revenue_amount::DECIMAL(25, 2) * (tier2_rate - tier1_rate), 2)::DECIMAL(15, 2) AS tier2_diff
FROM master_lines LEFT JOIN first_rates USING (sales_rep)
