SELECT line_id, sales_rep, product_line, comm_period, if(comm_month >= crossing, crossing_period, NULL) AS tier2_period
FROM priced_lines LEFT JOIN group_months USING (sales_rep, line_key, comm_year, comm_month)
