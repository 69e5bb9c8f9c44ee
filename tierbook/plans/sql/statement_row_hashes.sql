WITH recipes (upload_id, row_no, joined) AS (
    SELECT upload_id, row_no, concat(sales_rep, invoice, sku, inv_date, due_date, rev_date, invoice_total)
    FROM load_grouped
    UNION ALL
    SELECT upload_id, row_no, concat(territory_key, sales_rep, po_number, customer, ship_to_zip, rev_date)
    FROM load_remittance
    UNION ALL
    SELECT upload_id, row_no, concat(client_name, invoice_no, item_id, sales_rep, rev_date, zip)
    FROM (SELECT * FROM load_paged UNION ALL SELECT * FROM load_pivot)
    UNION ALL
    SELECT upload_id, row_no, concat(rev_date, product_line, service_line, customer, sales_rep)
    FROM load_ledger
    UNION ALL
    SELECT upload_id, row_no, concat(customer_project, item_name, description, quantity, total, commission_rate, formula)
    FROM load_project
    UNION ALL
    SELECT upload_id, row_no, concat(invoice_id, item_id, sales_rep, rev_date, line_amount, ship_qty)
    FROM load_shipment
    UNION ALL
    SELECT upload_id, row_no, concat(client_name, num, 'Miscellaneous', memo, invoiced, paid, rev_date, sales_rep)
    FROM load_payment
    UNION ALL
    SELECT upload_id, row_no, concat(customer_number, invoice_number, sales_rep, rev_date, extension, item_code)
    FROM load_direct
    UNION ALL
    SELECT upload_id, row_no, concat(source_id, account_number, part_no, rev_date, comm_period, sales_total)
    FROM load_tracing
)
SELECT upload_id, row_no, sha256(joined) AS row_hash FROM recipes
