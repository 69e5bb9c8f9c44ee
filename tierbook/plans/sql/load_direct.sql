WITH records AS (
    SELECT upload_id, row_no, comm_period, c['Salesperson Number'].text AS salesperson_number,
        c['AR Division Number'].text AS ar_division_number, c['Customer Number'].text AS customer_number,
        c['Bill To Name'].text AS bill_to_name, c['Ship To Name'].text AS ship_to_name,
        c['Invoice Number'].text AS invoice_number, c['Invoice Date'].any_date AS rev_date,
        c['Customer PO Number'].text AS customer_po_number, c['Item Code'].text AS item_code,
        c['Alias Item Number'].text AS alias_item_number, c['Item Code Description'].text AS item_code_description,
        coalesce(c['Quantity Ordered'].money, 0) AS quantity_ordered, coalesce(c['Qty Shipped'].money, 0) AS qty_shipped,
        coalesce(c['Quantity Backordered'].money, 0) AS quantity_backordered,
        coalesce(c['Unit Price'].money, 0) AS unit_price, coalesce(c['Extension'].money, 0) AS extension,
        c['Comment'].text AS comment, c['Order Date'].any_date AS order_date,
        c['Sales Order Number'].text AS sales_order_number, c['Ship To State'].text AS ship_to_state,
        c['Ship To Zip Code'].text AS ship_to_zip_code, c['UD F LOTBUS'].text AS ud_f_lotbus,
        coalesce(try_cast(CASE
            WHEN contains(stated.text, '%') THEN round(stated.comma_rate * 0.01, 6)
            WHEN stated.text[1] IN ('+', '-') THEN 0
            WHEN stated.number >= 1 THEN round(stated.number * 0.01, 4)
            ELSE round(stated.number, 4)
        END AS DECIMAL(9, 6)), 0)::DECIMAL(9, 6) AS commission_rate,
        coalesce(c['Commission Amount'].money, 0) AS commission_amount
    FROM (SELECT *, c['Commission Percentage'] AS stated FROM data_rows WHERE layout = 'direct')
)
SELECT *,
    (SELECT first(sales_rep ORDER BY territory_id) FROM territory_accounts
        WHERE source = 'direct' AND customer_field = 'Customer Number' AND account = customer_number) AS sales_rep
FROM records
