WITH moved AS (
    SELECT coalesce(territory_rep, sales_rep) AS sales_rep, sales_rep AS former_rep,
        lower(coalesce(territory_rep, sales_rep)) AS rep_key, line_key, comm_year, comm_month, sales_amount,
        revenue_amount::DECIMAL(25, 2) AS revenue
    FROM priced_lines LEFT JOIN reattribute_history USING (line_id)
), running AS (
    SELECT sales_rep, line_key, comm_year, threshold, round(revenue * tier1_rate, 2) AS tier1,
        round(revenue * (tier2_rate - tier1_rate), 2) AS diff,
        sum(coalesce(sales_amount, 0)) OVER (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month) AS sold
    FROM moved LEFT JOIN first_rates USING (sales_rep) LEFT JOIN first_thresholds USING (rep_key, line_key, comm_year)
), entries AS (
    SELECT sales_rep, comm_year, payout AS paid_before FROM tiered_payout
    UNION ALL BY NAME
    SELECT sales_rep, comm_year, sum(tier1) + if(bool_or(sold >= threshold), sum(diff), 0) AS paid_after
    FROM running
    GROUP BY sales_rep, line_key, comm_year
    UNION ALL BY NAME
    SELECT sales_rep, comm_year, 1 AS gained FROM moved WHERE sales_rep IS DISTINCT FROM former_rep
    UNION ALL BY NAME
    SELECT former_rep AS sales_rep, comm_year, 1 AS lost FROM moved WHERE moved.sales_rep <> former_rep
)
SELECT sales_rep, comm_year, count(gained) AS lines_gained, count(lost) AS lines_lost,
    coalesce(sum(paid_before), 0)::DECIMAL(25, 2) AS payout_before,
    coalesce(sum(paid_after), 0)::DECIMAL(25, 2) AS payout_after,
    (payout_after - payout_before)::DECIMAL(25, 2) AS difference
FROM entries
WHERE sales_rep IS NOT NULL
GROUP BY sales_rep, comm_year
