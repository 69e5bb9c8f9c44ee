SELECT grouping(rev_year, source, line_key, rep_category)::INT AS rolled_up, rev_year, source, line_key, rep_category,
    count(*) AS line_count, count(DISTINCT sales_rep) AS rep_count,
    coalesce(sum(sales_amount), 0)::DECIMAL(25, 2) AS sales, coalesce(sum(revenue_amount), 0)::DECIMAL(25, 2) AS revenue,
    sum(if(sales_amount < 0, sales_amount, 0))::DECIMAL(25, 2) AS returned
FROM priced_lines
GROUP BY CUBE (rev_year, source, line_key, rep_category)
HAVING count(*) > 0
