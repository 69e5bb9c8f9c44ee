SELECT upload_id, row_no, comm_period, c['Source'].text AS distributor, c['Sales Group'].text AS sales_group, source_id,
    (SELECT first(sales_rep ORDER BY territory_id) FROM territory_accounts
        WHERE source = 'tracing' AND customer_field = 'Source ID'
            AND ltrim(account, '0') = ltrim(source_id, '0')) AS sales_rep,
    c['Account Number'].id AS account_number, c['Account Name'].text AS account_name, c['Street'].text AS street,
    c['City'].text AS city, c['State'].text AS state, c['Zip'].text AS zip, c['Description'].text AS description,
    c['Part #'].text AS part_no, c['Invoice Date'].any_date AS rev_date,
    coalesce(c['Qty Shipped'].money, 0) AS qty_shipped, c['UOM'].text AS uom,
    coalesce(c['Sales Price'].money, 0) AS sales_price, sales_total, commission,
    coalesce(c['Unit Price'].money, 0) AS unit_price,
    try_cast(coalesce(round((commission * 100000)::HUGEINT // nullif(sales_total * 100, 0)::HUGEINT * 0.001, 2), 0)
        AS DECIMAL(15, 2)) AS comm_rate,
    c['Agreement'].text AS agreement
FROM (
    SELECT *, c['Source ID'].id AS source_id, coalesce(c['Sales Total'].money, 0) AS sales_total,
        coalesce(c['Commission'].money, 0) AS commission
    FROM data_rows
    WHERE layout = 'tracing' AND filled
)
