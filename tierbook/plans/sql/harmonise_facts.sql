SELECT line_id, data_source, comm_period, comm_year, comm_month, rev_date, rev_year, rev_month, sales_rep,
    product_line, sales_amount, revenue_amount, tier1_amount, tier2_diff
FROM priced_lines
