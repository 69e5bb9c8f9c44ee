WITH customers AS (
    SELECT sales_rep, year(rev_date)::INT AS rev_year, customer_name,
        coalesce(sum(revenue_amount), 0)::DECIMAL(25, 2) AS revenue, count(*) AS line_count
    FROM named_lines
    WHERE sales_rep IS NOT NULL AND rev_date IS NOT NULL AND customer_name IS NOT NULL
    GROUP BY ALL
)
SELECT sales_rep, rev_year, (row_number() OVER (rep_year ORDER BY revenue DESC, customer_name))::INT AS place,
    customer_name, revenue, line_count,
    if(sum(revenue) OVER rep_year > 0, revenue::DOUBLE / (sum(revenue) OVER rep_year)::DOUBLE, NULL) AS share
FROM customers
WINDOW rep_year AS (PARTITION BY sales_rep, rev_year)
QUALIFY place <= 5
