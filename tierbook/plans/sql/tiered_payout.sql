SELECT sales_rep, line_key, comm_year, comm_month, sales, cum_sales, threshold, tier1, tier2_diff,
    CASE WHEN comm_month = crossing THEN 'crossing' WHEN comm_month > crossing THEN 'tier2' ELSE 'tier1' END AS phase,
    (tier1 + CASE phase WHEN 'crossing' THEN cum_diff WHEN 'tier2' THEN tier2_diff ELSE 0 END)::DECIMAL(25, 2) AS payout
FROM group_months
