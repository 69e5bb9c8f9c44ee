SELECT upload_id, rev_period, stored_lines, stored_sales, new_lines, new_sales
FROM (
    SELECT upload_id, office_id, source, strftime(rev_date, '%Y-%m') AS rev_period, count(*) AS new_lines,
        coalesce(sum(sales_amount), 0)::DECIMAL(25, 2) AS new_sales
    FROM map_statement_lines
    GROUP BY ALL
) JOIN (
    SELECT office_id, source, strftime(rev_date, '%Y-%m') AS rev_period, count(*) AS stored_lines,
        coalesce(sum(sales_amount), 0)::DECIMAL(25, 2) AS stored_sales
    FROM master_lines
    GROUP BY ALL
) USING (office_id, source, rev_period)
