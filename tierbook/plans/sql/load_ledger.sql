SELECT upload_id, row_no, comm_period, c['Date'].slash_date AS rev_date,
    CASE WHEN regexp_matches(mapped, '[^\s\v\x85\p{Z}]') THEN mapped END AS product_line,
    c['Service Lines'].text AS service_line, c['Customer'].text AS customer,
    c['Transaction type'].text AS transaction_type, coalesce(c['Amount line'].money, 0) AS amount_line,
    coalesce(c['Purchase price'].money, 0) AS purchase_price, coalesce(c['Quantity'].money, 0) AS quantity,
    try_cast(round(amount_line - quantity * coalesce(c['Purchase price'].unrounded, 0), 2) AS DECIMAL(15, 2)) AS margin,
    c['Num'].text AS num, c['Line order'].text AS line_order, c['Purchase description'].text AS purchase_description,
    c['Sales Rep Name'].text AS sales_rep, c['Sales Rep Territory'].text AS sales_rep_territory,
    c['Product/Service'].text AS product_service
FROM data_rows
LEFT JOIN (SELECT service_line AS service, last(product_line ORDER BY map_id) AS mapped FROM service_map GROUP BY ALL)
    ON service = c['Service Lines'].text
WHERE layout = 'ledger' AND c['Line order'].number IS DISTINCT FROM 0 AND c['Quantity'].text IS NOT NULL
    AND c['Company name'].text IS DISTINCT FROM 'Internal Transfers'
    AND coalesce(c['Purchase description'].text, '') NOT ILIKE '%shipping%' AND c['Date'].slash_date IS NOT NULL
