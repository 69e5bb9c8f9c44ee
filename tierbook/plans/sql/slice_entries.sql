-- Every line, payout and objective, once for each slice that it counts in.
WITH entries AS (
    SELECT sales_rep, line_key, rev_year AS report_year, rev_month AS month_no, sales_amount, revenue_amount
    FROM priced_lines
    WHERE rev_date IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT sales_rep, line_key, comm_year AS report_year FROM priced_lines
    UNION ALL BY NAME
    SELECT sales_rep, line_key, comm_year AS report_year, comm_month AS month_no, payout AS paid FROM tiered_payout
    UNION ALL BY NAME
    SELECT sales_rep, lower(product_line) AS line_key, plan_year AS report_year, plan_month AS month_no, objective AS goal
    FROM rep_objectives
)
SELECT 'rep_line' AS scope, * FROM entries WHERE sales_rep IS NOT NULL AND line_key IS NOT NULL
UNION ALL SELECT 'rep', * REPLACE (NULL AS line_key) FROM entries WHERE sales_rep IS NOT NULL
UNION ALL SELECT 'line', * REPLACE (NULL AS sales_rep) FROM entries WHERE line_key IS NOT NULL
UNION ALL SELECT 'all', * REPLACE (NULL AS sales_rep, NULL AS line_key) FROM entries
