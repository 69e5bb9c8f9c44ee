SELECT line_id, comm_period, sales_rep, product_line, revenue_amount, tier1_amount, tier2_diff,
    CASE WHEN sales_rep IS NULL THEN 'no_rep' WHEN tier1_rate IS NULL THEN 'no_rates'
        WHEN revenue_amount IS NULL THEN 'no_revenue' END AS problem
FROM priced_lines
