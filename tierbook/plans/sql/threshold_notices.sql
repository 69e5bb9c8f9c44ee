SELECT DISTINCT sales_rep, line_key, comm_year, if(threshold IS NULL, 'missing', 'reached') AS notice, threshold,
    crossing_period AS tier2_period
FROM group_months
WHERE threshold IS NULL OR crossing IS NOT NULL
