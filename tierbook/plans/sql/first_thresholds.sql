-- The threshold entered first for each rep and product line, in any case, and year.
SELECT lower(sales_rep) AS rep_key, lower(product_line) AS line_key, plan_year AS comm_year,
    first(threshold ORDER BY threshold_id) AS threshold
FROM tier_thresholds
GROUP BY ALL
