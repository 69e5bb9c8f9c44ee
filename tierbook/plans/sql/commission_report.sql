SELECT comm_year, (row_number() OVER (PARTITION BY comm_year ORDER BY grouping(line_key), min(spelling)))::INT AS position,
    if(grouping(line_key) = 1, 'Sub-total', min(spelling)) AS product_line, grouping(line_key) = 1 AS is_subtotal,
    sum(if(comm_month = 1, payout, 0))::DECIMAL(25, 2) AS january,
    sum(if(comm_month = 2, payout, 0))::DECIMAL(25, 2) AS february,
    sum(if(comm_month = 3, payout, 0))::DECIMAL(25, 2) AS march,
    sum(if(comm_month = 4, payout, 0))::DECIMAL(25, 2) AS april,
    sum(if(comm_month = 5, payout, 0))::DECIMAL(25, 2) AS may,
    sum(if(comm_month = 6, payout, 0))::DECIMAL(25, 2) AS june,
    sum(if(comm_month = 7, payout, 0))::DECIMAL(25, 2) AS july,
    sum(if(comm_month = 8, payout, 0))::DECIMAL(25, 2) AS august,
    sum(if(comm_month = 9, payout, 0))::DECIMAL(25, 2) AS september,
    sum(if(comm_month = 10, payout, 0))::DECIMAL(25, 2) AS october,
    sum(if(comm_month = 11, payout, 0))::DECIMAL(25, 2) AS november,
    sum(if(comm_month = 12, payout, 0))::DECIMAL(25, 2) AS december,
    sum(payout)::DECIMAL(25, 2) AS total
FROM tiered_payout JOIN group_months USING (sales_rep, line_key, comm_year, comm_month)
GROUP BY comm_year, ROLLUP (line_key)
