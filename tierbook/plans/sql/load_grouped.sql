WITH filled_rows AS (
    SELECT upload_id, row_no, comm_period, c,
        last_value(c['Sales Rep'].text IGNORE NULLS) OVER above AS vendor_rep,
        last_value(c['Cust. ID'].text IGNORE NULLS) OVER above AS cust_id,
        last_value(c['Cust- Name'].text IGNORE NULLS) OVER above AS cust_name,
        last_value(c['Name'].text IGNORE NULLS) OVER above AS name,
        last_value(c['Address'].text IGNORE NULLS) OVER above AS address,
        last_value(c['City'].text IGNORE NULLS) OVER above AS city,
        last_value(c['State'].text IGNORE NULLS) OVER above AS state,
        last_value(c['Invoice'].id IGNORE NULLS) OVER above AS invoice
    FROM data_rows
    WHERE layout = 'grouped' AND filled AND concat(cells[1], ' ', c['Cust. ID'].text) NOT ILIKE '%total%'
    WINDOW above AS (PARTITION BY upload_id ORDER BY row_no)
)
SELECT upload_id, row_no, comm_period, vendor_rep,
    (SELECT first(sales_rep ORDER BY territory_id) FROM territory_accounts
        WHERE source = 'grouped' AND account = name) AS sales_rep,
    cust_id, cust_name, name, address, city, state, invoice, c['SKU'].text AS sku,
    c['Inv Date'].any_date AS inv_date, c['Due Date'].any_date AS due_date, c['ClosedDate'].any_date AS rev_date,
    try_cast(round(c['Days Past'].number) AS INT) AS days_past,
    try_cast(round(c['Rep %'].comma_rate, 6) AS DECIMAL(9, 6)) AS rep_rate,
    c['Invoice Total'].money AS invoice_total, c['Total Rep Due'].money AS total_rep_due
FROM filled_rows
