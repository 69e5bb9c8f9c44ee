SELECT sales_rep, line_key, comm_year, comm_month, cum_sales, phase, payout FROM tiered_payout
