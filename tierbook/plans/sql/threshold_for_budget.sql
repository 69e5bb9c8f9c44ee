WITH years AS (
    SELECT line_key, comm_year, sales_rep, crossing, max(cum_sales) AS peak, sum(tier2_diff) AS diff
    FROM group_months
    GROUP BY ALL
), budgets AS (
    SELECT line_key, comm_year, sum(if(crossing IS NULL, 0, diff))::DECIMAL(25, 2) AS budget FROM years GROUP BY ALL
), costs AS (
    -- The cost only changes at 0 and just above a peak.
    SELECT line_key, comm_year, flat_threshold, sum(if(peak >= flat_threshold, diff, 0))::DECIMAL(25, 2) AS flat_cost,
        count(*) FILTER (peak >= flat_threshold) AS crossed_count
    FROM (SELECT DISTINCT line_key, comm_year, unnest([0, greatest(floor(peak) + 1, 0)])::BIGINT AS flat_threshold FROM years)
    JOIN years USING (line_key, comm_year)
    GROUP BY ALL
), affordable AS (
    SELECT costs.*
    FROM costs JOIN budgets USING (line_key, comm_year)
    QUALIFY max(flat_cost) OVER (PARTITION BY line_key, comm_year ORDER BY flat_threshold DESC) <= budget
)
SELECT DISTINCT ON (line_key, comm_year) *
FROM budgets LEFT JOIN affordable USING (line_key, comm_year)
ORDER BY flat_threshold
