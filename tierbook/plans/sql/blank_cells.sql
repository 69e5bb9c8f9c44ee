WITH records AS (
    SELECT upload_id AS id, row_no AS line, COLUMNS(*) IS NULL AS "\0" FROM load_grouped
    UNION ALL BY NAME SELECT upload_id AS id, row_no AS line, COLUMNS(*) IS NULL AS "\0" FROM load_remittance
    UNION ALL BY NAME SELECT upload_id AS id, row_no AS line, COLUMNS(*) IS NULL AS "\0" FROM load_paged
    UNION ALL BY NAME SELECT upload_id AS id, row_no AS line, COLUMNS(*) IS NULL AS "\0" FROM load_pivot
    UNION ALL BY NAME SELECT upload_id AS id, row_no AS line, COLUMNS(*) IS NULL AS "\0" FROM load_ledger
    UNION ALL BY NAME SELECT upload_id AS id, row_no AS line, COLUMNS(*) IS NULL AS "\0" FROM load_project
    UNION ALL BY NAME SELECT upload_id AS id, row_no AS line, COLUMNS(*) IS NULL AS "\0" FROM load_shipment
    UNION ALL BY NAME SELECT upload_id AS id, row_no AS line, COLUMNS(*) IS NULL AS "\0" FROM load_payment
    UNION ALL BY NAME
    SELECT upload_id AS id, row_no AS line, COLUMNS(* EXCLUDE (rev_date, comm_rate, agreement)) IS NULL AS "\0"
    FROM load_tracing
    UNION ALL BY NAME
    SELECT upload_id AS id, row_no AS line,
        COLUMNS(['customer_number', 'qty_shipped', 'unit_price', 'extension', 'commission_rate', 'commission_amount',
            'comm_period']) IS NULL AS "\0"
    FROM load_direct
)
SELECT upload_id, line AS row_no, layout, list(column_name ORDER BY column_name) AS blank_columns
FROM (UNPIVOT records ON COLUMNS(* EXCLUDE (id, line)) INTO NAME column_name VALUE is_blank)
JOIN uploads ON upload_id = id
WHERE is_blank
GROUP BY ALL
