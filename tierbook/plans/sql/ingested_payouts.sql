-- The tier rule on the ingested lines: a month pays what it adds to the year's earnings.
WITH months AS (
    SELECT sales_rep, line_key, comm_year, comm_month, comm_period, threshold,
        coalesce(sum(tier1_amount), 0) AS tier1,
        sum(coalesce(sum(sales_amount), 0)) OVER so_far AS cum_sales,
        sum(coalesce(sum(tier2_diff), 0)) OVER so_far AS cum_diff
    FROM (SELECT *, lower(sales_rep) AS rep_key FROM ingested_lines WHERE sales_rep IS NOT NULL)
    LEFT JOIN first_thresholds USING (rep_key, line_key, comm_year)
    GROUP BY sales_rep, line_key, comm_year, comm_month, comm_period, threshold
    WINDOW so_far AS (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month)
), earnings AS (
    SELECT *, min(comm_period) FILTER (cum_sales >= threshold)
            OVER (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month) AS tier2_period,
        if(tier2_period IS NULL, 0, cum_diff) AS earned
    FROM months
)
SELECT sales_rep, line_key, comm_year, comm_month, tier2_period,
    tier1 + earned - lag(earned, 1, 0) OVER (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month) AS payout
FROM earnings
