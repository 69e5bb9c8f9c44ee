SELECT DISTINCT ON (sales_rep, line_key, comm_year) sales_rep, line_key, comm_year, threshold, saved_at AS alert_at,
    (sum(coalesce(sales_amount, 0)) OVER (PARTITION BY sales_rep, line_key, comm_year ORDER BY saved_at))::DECIMAL(25, 2)
        AS sales_at_alert
FROM priced_lines JOIN first_thresholds USING (rep_key, line_key, comm_year)
QUALIFY sales_at_alert >= threshold
ORDER BY saved_at
