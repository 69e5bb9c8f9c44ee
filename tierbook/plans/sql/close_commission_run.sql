SELECT sales_rep, line_key, comm_year, comm_month, coalesce(earlier.payout, 0)::DECIMAL(25, 2) AS payout_before,
    coalesce(later.payout, 0)::DECIMAL(25, 2) AS payout_after,
    (payout_after - payout_before)::DECIMAL(25, 2) AS adjustment
FROM tiered_payout AS earlier FULL JOIN ingested_payouts AS later USING (sales_rep, line_key, comm_year, comm_month)
WHERE adjustment <> 0
