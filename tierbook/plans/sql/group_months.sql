-- The monthly sums of each rep, product line and commission year, and the month in which these cross.
WITH months AS (
    SELECT sales_rep, line_key, comm_year, comm_month, threshold, min(product_line) AS spelling,
        coalesce(sum(sales_amount), 0)::DECIMAL(25, 2) AS sales, coalesce(sum(tier1_amount), 0)::DECIMAL(25, 2) AS tier1,
        coalesce(sum(tier2_diff), 0)::DECIMAL(25, 2) AS tier2_diff
    FROM priced_lines LEFT JOIN first_thresholds USING (rep_key, line_key, comm_year)
    WHERE sales_rep IS NOT NULL
    GROUP BY ALL
), running AS (
    SELECT *, (sum(sales) OVER so_far)::DECIMAL(25, 2) AS cum_sales, sum(tier2_diff) OVER so_far AS cum_diff
    FROM months
    WINDOW so_far AS (PARTITION BY sales_rep, line_key, comm_year ORDER BY comm_month)
)
SELECT *, min(comm_month) FILTER (cum_sales >= threshold) OVER (PARTITION BY sales_rep, line_key, comm_year) AS crossing,
    printf('%d-%02d', comm_year, crossing) AS crossing_period
FROM running
