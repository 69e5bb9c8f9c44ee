SELECT * EXCLUDE (line_key, comm_year, comm_month, payout)
FROM ingested_lines LEFT JOIN ingested_payouts USING (sales_rep, line_key, comm_year, comm_month)
