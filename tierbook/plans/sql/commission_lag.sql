WITH lags AS (
    SELECT source, strftime(rev_date, '%Y-%m') AS rev_period,
        date_diff('month', rev_date, (comm_period || '-01')::DATE)::INT AS lag_months, count(*) AS line_count,
        coalesce(sum(revenue_amount), 0)::DECIMAL(25, 2) AS revenue
    FROM master_lines
    WHERE rev_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER so_far)::DECIMAL(25, 2) AS cum_revenue,
    sum(line_count) OVER so_far / sum(line_count) OVER (PARTITION BY source, rev_period) AS line_share
FROM lags
WINDOW so_far AS (PARTITION BY source, rev_period ORDER BY lag_months)
