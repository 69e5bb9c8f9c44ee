WITH loaded (upload_id, row_no, fields) AS (
    SELECT upload_id, row_no,
        ['address=' || address, 'city=' || city, 'cust_id=' || cust_id, 'cust_name=' || cust_name,
        'days_past=' || days_past, 'due_date=' || due_date, 'inv_date=' || inv_date, 'invoice=' || invoice,
        'rep_rate=' || rep_rate, 'sku=' || sku, 'state=' || state, 'vendor_rep=' || vendor_rep]
    FROM load_grouped
    UNION ALL
    SELECT upload_id, row_no,
        ['agency=' || agency, 'comm_rate=' || comm_rate, 'contract=' || contract, 'customer=' || customer,
        'doc_num=' || doc_num, 'item_class=' || item_class, 'po_number=' || po_number, 'ship_to_zip=' || ship_to_zip,
        'vendor_rep=' || vendor_rep]
    FROM load_remittance
    UNION ALL
    SELECT upload_id, row_no,
        ['comm_rate=' || comm_rate, 'invoice_no=' || invoice_no, 'item_id=' || item_id, 'rep_code=' || rep_code,
        'state=' || state, 'zip=' || zip]
    FROM load_paged
    UNION ALL
    SELECT upload_id, row_no,
        ['comm_rate=' || comm_rate, 'invoice_no=' || invoice_no, 'item_id=' || item_id, 'rep_code=' || rep_code,
        'state=' || state, 'zip=' || zip]
    FROM load_pivot
    UNION ALL
    SELECT upload_id, row_no,
        ['line_order=' || line_order, 'num=' || num, 'product_service=' || product_service,
        'purchase_description=' || purchase_description, 'purchase_price=' || purchase_price, 'quantity=' || quantity,
        'sales_rep_territory=' || sales_rep_territory, 'service_line=' || service_line,
        'transaction_type=' || transaction_type]
    FROM load_ledger
    UNION ALL
    SELECT upload_id, row_no,
        ['commission_rate=' || commission_rate, 'customer_project=' || customer_project,
        'description=' || description, 'document_number=' || document_number, 'item_name=' || item_name,
        'quantity=' || quantity, 'ship_to=' || ship_to]
    FROM load_project
    UNION ALL
    SELECT upload_id, row_no,
        ['address_ship_to=' || address_ship_to, 'bill_name=' || bill_name, 'commission_rate=' || commission_rate,
        'customer_type=' || customer_type, 'invoice_id=' || invoice_id, 'item_id=' || item_id,
        'item_name=' || item_name, 'prod_fam=' || prod_fam, 'sales_order_id=' || sales_order_id,
        'ship_qty=' || ship_qty, 'ship_to_city=' || ship_to_city, 'ship_to_name=' || ship_to_name,
        'ship_to_state=' || ship_to_state, 'unit_price=' || unit_price]
    FROM load_shipment
    UNION ALL
    SELECT upload_id, row_no,
        ['comm_amount=' || comm_amount, 'invoice_date=' || invoice_date, 'memo=' || memo, 'num=' || num]
    FROM load_payment
    UNION ALL
    SELECT upload_id, row_no,
        ['alias_item_number=' || alias_item_number, 'ar_division_number=' || ar_division_number,
        'bill_to_name=' || bill_to_name, 'comment=' || comment, 'commission_rate=' || commission_rate,
        'customer_po_number=' || customer_po_number, 'invoice_number=' || invoice_number, 'item_code=' || item_code,
        'item_code_description=' || item_code_description, 'order_date=' || order_date, 'qty_shipped=' || qty_shipped,
        'quantity_backordered=' || quantity_backordered, 'quantity_ordered=' || quantity_ordered,
        'sales_order_number=' || sales_order_number, 'salesperson_number=' || salesperson_number,
        'ship_to_name=' || ship_to_name, 'ship_to_state=' || ship_to_state, 'ship_to_zip_code=' || ship_to_zip_code,
        'ud_f_lotbus=' || ud_f_lotbus, 'unit_price=' || unit_price]
    FROM load_direct
    UNION ALL
    SELECT upload_id, row_no,
        ['account_name=' || account_name, 'account_number=' || account_number, 'agreement=' || agreement,
        'city=' || city, 'comm_rate=' || comm_rate, 'description=' || description, 'distributor=' || distributor,
        'part_no=' || part_no, 'qty_shipped=' || qty_shipped, 'sales_group=' || sales_group,
        'sales_price=' || sales_price, 'state=' || state, 'street=' || street, 'unit_price=' || unit_price,
        'uom=' || uom, 'zip=' || zip]
    FROM load_tracing
), stored (line_id, customer_key, fields) AS (
    SELECT line_id, customer_key,
        ['contract=' || contract, 'customer=' || customer, 'description=' || description, 'invoice_no=' || invoice_no,
        'item_code=' || item_code, 'quantity=' || quantity, 'service_line=' || service_line, 'state=' || state,
        'stated_rate=' || stated_rate, 'zip=' || zip]
    FROM master_lines
)
SELECT line_id, upload_id, row_no, line.office_id, line.source, line.comm_period, line.rev_date, line.sales_rep,
    line.product_line, coalesce(corrected.customer_key, stored.customer_key) AS customer_key, line.sales_amount,
    line.revenue_amount,
    [field FOR field IN coalesce(loaded.fields, stored.fields, []) IF field IS NOT NULL] AS own_fields
FROM ingested_lines AS line
LEFT JOIN stored USING (line_id)
LEFT JOIN apply_corrections AS corrected USING (upload_id, row_no)
LEFT JOIN loaded USING (upload_id, row_no)
