-- Each rep's rates as entered first.
SELECT DISTINCT ON (sales_rep) sales_rep, rep_category, tier1_rate, tier2_rate FROM rep_rates ORDER BY rate_id
