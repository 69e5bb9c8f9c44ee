WITH running AS (
    SELECT *, comm_period[:4]::INT AS plan_year,
        sum(coalesce(sales_amount, 0)) OVER (PARTITION BY sales_rep, product_line, plan_year ORDER BY comm_period) AS sold
    FROM master_lines
    WHERE source = 'ledger'
)
SELECT line_id, sales_rep, product_line, comm_period,
    min(comm_period) FILTER (sold >= threshold)
        OVER (PARTITION BY sales_rep, product_line, plan_year ORDER BY comm_period) AS tier2_period
FROM running
LEFT JOIN (SELECT DISTINCT ON (sales_rep, product_line, plan_year) * FROM tier_thresholds ORDER BY threshold_id DESC)
    USING (sales_rep, product_line, plan_year)
