WITH candidates AS (
    SELECT line_id, NULL::BIGINT AS upload_id, NULL::BIGINT AS row_no, office_id, comm_period, rev_date, sales_rep,
        product_line, sales_amount, revenue_amount, 0 AS turn
    FROM master_lines
    WHERE source = 'ledger'
    UNION ALL
    SELECT NULL, upload_id, row_no, office_id, line.comm_period, rev_date, sales_rep, product_line, amount_line, margin,
        turn
    FROM load_ledger AS line JOIN dated_uploads USING (upload_id)
), removals AS (
    SELECT *
    FROM (SELECT DISTINCT turn, office_id, last_day(rev_date) AS month_end FROM candidates)
    JOIN (SELECT DISTINCT turn, product_line FROM candidates) USING (turn)
)
SELECT * EXCLUDE (turn)
FROM candidates AS line
ANTI JOIN removals ON removals.turn > line.turn AND removals.office_id = line.office_id
    AND month_end = last_day(rev_date) AND removals.product_line IS NOT DISTINCT FROM line.product_line
