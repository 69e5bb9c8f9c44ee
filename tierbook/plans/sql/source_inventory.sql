SELECT source, upper(source[1]) || source[2:] AS label, count(*) AS line_count, count(*) - count(rev_date) AS undated_lines,
    count(DISTINCT sales_rep) AS rep_count, min(rev_date) AS first_rev_date, max(rev_date) AS last_rev_date,
    max(comm_period) AS last_comm_period
FROM master_lines
GROUP BY source
