WITH revenues AS (
    SELECT sales_rep, product_line, rev_year, sum(revenue_amount)::DECIMAL(25, 2) AS prior_revenue
    FROM priced_lines
    WHERE rev_month <= (SELECT max(rev_month) FROM priced_lines WHERE source = 'ledger')
    GROUP BY ALL
), limits AS (
    SELECT sales_rep, product_line, plan_year AS rev_year, first(threshold ORDER BY threshold_id) AS threshold
    FROM tier_thresholds
    GROUP BY ALL
)
SELECT line_id, prior_revenue, (prior_revenue + revenue_amount >= threshold) IS TRUE AS qualifies,
    min(comm_period) FILTER (qualifies) OVER (PARTITION BY sales_rep, product_line, comm_year) AS provisional_period
FROM priced_lines
LEFT JOIN revenues USING (sales_rep, product_line, rev_year)
LEFT JOIN limits USING (sales_rep, product_line, rev_year)
WHERE source = 'ledger'
