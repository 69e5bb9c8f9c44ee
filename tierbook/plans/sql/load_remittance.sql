WITH first_fill AS (
    SELECT upload_id, row_no, comm_period, c,
        last_value(c['Rep'].id IGNORE NULLS) OVER above AS vendor_rep,
        last_value(c['Customer'].text IGNORE NULLS) OVER above AS customer,
        last_value(c['PO Number'].text IGNORE NULLS) OVER above AS po_number,
        last_value(c['Ship To Zip'].id IGNORE NULLS) OVER above AS ship_to_zip,
        last_value(c['Item Class'].text IGNORE NULLS) OVER above AS item_class,
        last_value(c['Date Paid'].dash_date IGNORE NULLS) OVER above AS rev_date,
        try_cast(round(c['Comm Rate'].comma_rate * 0.01, 6) AS DECIMAL(9, 6)) AS comm_rate
    FROM data_rows
    WHERE layout = 'remittance' AND filled AND coalesce(c['Doc Num'].text, '') NOT ILIKE '%total%'
    WINDOW above AS (PARTITION BY upload_id ORDER BY row_no)
), second_fill AS (
    SELECT *, ship_to_zip || '; ' || customer AS territory_key,
        last_value(c['Agency'].text IGNORE NULLS) OVER rated_above AS agency,
        last_value(c['Contract'].text IGNORE NULLS) OVER rated_above AS contract,
        last_value(c['Doc Num'].text IGNORE NULLS) OVER rated_above AS doc_num
    FROM first_fill
    WHERE comm_rate IS NOT NULL
    WINDOW rated_above AS (PARTITION BY upload_id ORDER BY row_no)
)
SELECT upload_id, row_no, comm_period, agency, vendor_rep, doc_num, customer, po_number, ship_to_zip, rev_date,
    contract, item_class, comm_rate, c['Doc Amt'].money AS doc_amt, c['Comm Amt'].money AS comm_amt, territory_key,
    (SELECT first(sales_rep ORDER BY territory_id) FROM territory_accounts
        WHERE source = 'remittance' AND ltrim(account, '0') = ltrim(territory_key, '0')
            AND rev_date BETWEEN valid_from AND coalesce(valid_until, 'infinity')) AS sales_rep
FROM second_fill
