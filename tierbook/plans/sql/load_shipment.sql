WITH shipped AS (
    SELECT upload_id, row_no, comm_period, c, c['Invoice ID'].text AS invoice_id, c['Invoice Date'].any_date AS rev_date,
        c['Customer ID'].text AS customer_id, c['Bill Name'].text AS bill_name,
        c['Sales Order ID'].text AS sales_order_id, c['Item ID'].text AS item_id, c['Item Name'].text AS item_name,
        c['Prod Fam'].text AS prod_fam, c['Unit Price'].money AS unit_price,
        coalesce(c['Ship Qty'].money, 0) AS ship_qty, c['Customer Type'].text AS customer_type,
        c['Ship To Name'].text AS ship_to_name, c['Address Ship to'].text AS address_ship_to,
        c['Ship To City'].text AS ship_to_city, c['Ship To State'].text AS ship_to_state
    FROM data_rows
    WHERE layout = 'shipment'
)
SELECT * EXCLUDE (c),
    (SELECT first(sales_rep ORDER BY territory_id) FROM territory_accounts
        WHERE source = 'shipment' AND account = customer_id) AS sales_rep,
    c['Line Amount'].money AS line_amount,
    try_cast(round(c['Commission %'].rate, 6) AS DECIMAL(9, 6)) AS commission_rate,
    c['Commission $'].money AS commission_amount
FROM shipped
WHERE coalesce(invoice_id, c['Invoice Date'].text, customer_id, bill_name, sales_order_id, item_id, item_name, prod_fam,
    c['Unit Price'].text, c['Ship Qty'].text, customer_type, ship_to_name, address_ship_to, ship_to_city,
    ship_to_state) IS NOT NULL
