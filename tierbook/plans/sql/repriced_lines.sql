-- The commission amounts of the stored lines at the uploaded rates.
SELECT line_id, round(revenue_amount::DECIMAL(25, 2) * tier1_rate, 2)::DECIMAL(15, 2) AS new_tier1,
    round(revenue_amount::DECIMAL(25, 2) * (tier2_rate - tier1_rate), 2)::DECIMAL(15, 2) AS new_diff
FROM master_lines
LEFT JOIN (SELECT DISTINCT ON (sales_rep) * FROM upload_rates ORDER BY office_id, position) USING (sales_rep)
