WITH loaded (upload_id, row_no, rev_date, sales_rep, product_line, customer_key, sales_amount, revenue_amount) AS (
    SELECT upload_id, row_no, rev_date, sales_rep, 'Sterile Care', name, invoice_total, total_rep_due FROM load_grouped
    UNION ALL
    SELECT upload_id, row_no, rev_date, sales_rep, 'Storage', territory_key, doc_amt, comm_amt FROM load_remittance
    UNION ALL
    SELECT upload_id, row_no, rev_date, sales_rep, 'Instruments', client_name, net_sales_amount, comm_amount
    FROM (SELECT * FROM load_paged UNION ALL SELECT * FROM load_pivot)
    UNION ALL
    SELECT upload_id, row_no, rev_date, sales_rep, product_line, customer, amount_line, margin FROM load_ledger
    UNION ALL
    SELECT upload_id, row_no, rev_date, sales_rep, 'Inspection', company, total, formula FROM load_project
    UNION ALL
    SELECT upload_id, row_no, rev_date, sales_rep, 'Lighting', customer_id, line_amount, commission_amount
    FROM load_shipment
    UNION ALL
    SELECT upload_id, row_no, rev_date, sales_rep, 'Miscellaneous', client_name, invoiced, paid FROM load_payment
    UNION ALL
    SELECT upload_id, row_no, rev_date, sales_rep, 'Surgical', customer_number, extension, commission_amount
    FROM load_direct
    UNION ALL
    SELECT upload_id, row_no, rev_date, sales_rep, 'Adhesives', source_id, sales_total, commission FROM load_tracing
)
SELECT upload_id, row_no, office_id, source, comm_period, rev_date, sales_rep, product_line, customer_key,
    sales_amount, revenue_amount
FROM loaded JOIN dated_uploads USING (upload_id)
