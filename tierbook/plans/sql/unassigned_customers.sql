SELECT source, customer_key, count(*) FILTER (sales_rep IS NULL) AS line_count,
    coalesce(sum(revenue_amount) FILTER (sales_rep IS NULL), 0)::DECIMAL(25, 2) AS revenue,
    any_value(sales_rep ORDER BY comm_period DESC, line_id DESC) FILTER (customer_key IS NOT NULL) AS last_rep,
    row_number() OVER (PARTITION BY source ORDER BY revenue DESC, customer_key NULLS LAST) AS priority
FROM master_lines
GROUP BY source, customer_key
HAVING line_count > 0
