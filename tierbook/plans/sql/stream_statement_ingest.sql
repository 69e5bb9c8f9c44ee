SELECT office_id, source, strftime(rev_date, '%Y-%m') AS rev_period, count(*) AS line_count,
    count(upload_id) AS new_lines, coalesce(sum(sales_amount), 0)::DECIMAL(25, 2) AS sales,
    coalesce(sum(revenue_amount), 0)::DECIMAL(25, 2) AS revenue, coalesce(sum(tier1_amount), 0)::DECIMAL(25, 2) AS tier1
FROM ingested_lines
GROUP BY ALL
