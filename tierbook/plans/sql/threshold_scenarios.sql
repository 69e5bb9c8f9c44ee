WITH outcomes AS (
    SELECT threshold_percent, comm_year, line_key, sales_rep, sum(tier1) AS tier1, sum(tier2_diff) AS diff,
        bool_or(cum_sales >= threshold * threshold_percent * 0.01) AS crosses
    FROM (SELECT *, unnest([50, 75, 100, 125, 150]) AS threshold_percent FROM group_months)
    GROUP BY ALL
)
SELECT threshold_percent, comm_year, line_key, count(*) AS group_count, count(*) FILTER (crosses) AS crossed_count,
    sum(tier1 + if(crosses, diff, 0))::DECIMAL(25, 2) AS payout, sum(if(crosses, diff, 0))::DECIMAL(25, 2) AS tier2_cost
FROM outcomes
GROUP BY ALL
