WITH candidates AS (
    SELECT line_id, NULL::BIGINT AS upload_id, NULL::BIGINT AS row_no, office_id, comm_period, rev_date, sales_rep,
        sales_amount, revenue_amount, 0 AS turn
    FROM master_lines
    WHERE source = 'shipment'
    UNION ALL
    SELECT NULL, upload_id, row_no, office_id, line.comm_period, rev_date, sales_rep, line_amount, commission_amount, turn
    FROM load_shipment AS line JOIN dated_uploads USING (upload_id)
)
SELECT * EXCLUDE (turn)
FROM candidates
QUALIFY rev_date IS NULL OR turn = max(turn) OVER (PARTITION BY office_id, last_day(rev_date))
