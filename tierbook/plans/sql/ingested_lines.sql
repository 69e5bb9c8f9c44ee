-- The stored lines and those of accepted uploads, without the ones that a later upload removes.
WITH candidates AS (
    SELECT line_id, office_id, source, comm_period, rev_date, sales_rep, product_line, sales_amount, revenue_amount,
        0 AS turn
    FROM master_lines
    UNION ALL BY NAME
    SELECT line.*, turn
    FROM apply_corrections AS line JOIN validate_uploads USING (upload_id) JOIN dated_uploads USING (upload_id)
    WHERE status = 'accepted'
), saves AS (
    SELECT office_id, source, turn, list(DISTINCT last_day(rev_date)) AS months, list(DISTINCT product_line) AS lines
    FROM candidates
    GROUP BY ALL
)
SELECT line_id, upload_id, row_no, office_id, source, comm_period, rev_date, sales_rep, product_line, sales_amount,
    revenue_amount, round(revenue_amount::DECIMAL(25, 2) * tier1_rate, 2)::DECIMAL(15, 2) AS tier1_amount,
    round(revenue_amount::DECIMAL(25, 2) * (tier2_rate - tier1_rate), 2)::DECIMAL(15, 2) AS tier2_diff,
    lower(product_line) AS line_key, comm_period[:4]::INT AS comm_year, comm_period[6:]::INT AS comm_month
FROM candidates AS line LEFT JOIN first_rates USING (sales_rep)
WHERE NOT EXISTS (
    SELECT 1 FROM saves
    WHERE saves.office_id = line.office_id AND saves.source = line.source AND saves.turn > line.turn
        AND list_contains(months, last_day(rev_date)) AND (line.source <> 'ledger' OR list_contains(lines, product_line))
)
