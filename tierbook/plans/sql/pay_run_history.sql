-- The tier rule applied anew, for every run, to the lines saved by its end.
WITH lines AS (
    SELECT *, strftime(make_timestamp(epoch_us(saved_at)), '%Y-%m') AS saved_month
    FROM priced_lines LEFT JOIN first_thresholds USING (rep_key, line_key, comm_year)
    WHERE sales_rep IS NOT NULL
), runs AS (
    SELECT sales_rep, line_key, comm_year, saved_month AS run_month, count(*) AS new_lines FROM lines GROUP BY ALL
), months AS (
    SELECT sales_rep, line_key, comm_year, run_month, new_lines, comm_month, threshold,
        coalesce(sum(sales_amount), 0) AS sales, coalesce(sum(tier1_amount), 0) AS tier1,
        coalesce(sum(tier2_diff), 0) AS diff
    FROM runs JOIN lines USING (sales_rep, line_key, comm_year)
    WHERE saved_month <= run_month
    GROUP BY ALL
), running AS (
    SELECT *, sum(sales) OVER so_far AS cum_sales, sum(diff) OVER so_far AS cum_diff
    FROM months
    WINDOW so_far AS (PARTITION BY sales_rep, line_key, comm_year, run_month ORDER BY comm_month)
), crossed AS (
    SELECT *, min(comm_month) FILTER (cum_sales >= threshold)
        OVER (PARTITION BY sales_rep, line_key, comm_year, run_month) AS crossing
    FROM running
), paid AS (
    SELECT sales_rep, line_key, comm_year, run_month, new_lines, printf('%d-%02d', comm_year, crossing) AS crossing_period,
        sum(tier1 + CASE WHEN comm_month = crossing THEN cum_diff WHEN comm_month > crossing THEN diff ELSE 0 END)
            ::DECIMAL(25, 2) AS earned
    FROM crossed
    GROUP BY ALL
)
SELECT *, (earned - coalesce(lag(earned) OVER in_turn, 0))::DECIMAL(25, 2) AS due
FROM paid
WINDOW in_turn AS (PARTITION BY sales_rep, line_key, comm_year ORDER BY run_month)
