SELECT sales_rep, line_key, comm_year, sum(tier1 + if(phase = 'crossing', tier2_diff, 0))::DECIMAL(25, 2) AS stamp_payout,
    sum(payout)::DECIMAL(25, 2) AS payout, (sum(payout) - stamp_payout)::DECIMAL(25, 2) AS shortfall
FROM tiered_payout
GROUP BY sales_rep, line_key, comm_year
