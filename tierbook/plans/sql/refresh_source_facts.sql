SELECT line_id, data_source, comm_year, sales_rep, revenue_amount,
    if(source = 'ledger', new_tier1, tier1_amount) AS tier1_amount,
    if(source = 'ledger', new_diff, tier2_diff) AS tier2_diff
FROM priced_lines JOIN repriced_lines USING (line_id)
