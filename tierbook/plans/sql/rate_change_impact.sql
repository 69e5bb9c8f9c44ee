SELECT sales_rep, comm_year,
    coalesce(sum(tier1_amount + if(crossing IS NULL, 0, line.tier2_diff)), 0)::DECIMAL(25, 2) AS payout_before,
    coalesce(sum(new_tier1 + if(crossing IS NULL, 0, new_diff)), 0)::DECIMAL(25, 2) AS payout_after,
    (payout_after - payout_before)::DECIMAL(25, 2) AS difference
FROM priced_lines AS line
JOIN repriced_lines USING (line_id)
JOIN group_months USING (sales_rep, line_key, comm_year, comm_month)
GROUP BY sales_rep, comm_year
