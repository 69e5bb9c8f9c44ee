SELECT line_id, sales_rep, product_line, comm_period, tier1_amount, line.tier2_diff,
    if(comm_month > crossing, comm_period, crossing_period) AS tier2_paid_in,
    coalesce(tier1_amount + if(crossing IS NULL, 0, line.tier2_diff), 0)::DECIMAL(25, 2) AS earned
FROM priced_lines AS line JOIN group_months USING (sales_rep, line_key, comm_year, comm_month)
