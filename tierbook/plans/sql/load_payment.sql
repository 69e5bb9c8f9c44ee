WITH entries AS (
    SELECT *,
        (cells[1] IS NULL AND c['Transaction Type'].text = 'Payment' AND lead(cells[1]) OVER sheet IS NULL
            AND lead(c['Transaction Type'].text) OVER sheet = 'Invoice') IS TRUE AS paired,
        CASE WHEN paired THEN lead(c) OVER sheet ELSE c END AS invoice,
        last_value(cells[1] IGNORE NULLS) OVER sheet AS nearest_client
    FROM data_rows
    WHERE layout = 'payment' AND list_any_value(cells[1:5]) IS NOT NULL
    WINDOW sheet AS (PARTITION BY upload_id ORDER BY row_no)
), records AS (
    SELECT upload_id, row_no, comm_period,
        CASE WHEN c['Transaction Type'].text = 'Payment' THEN nearest_client ELSE cells[1] END AS client_name,
        c['Date'].any_date AS rev_date, CASE WHEN paired THEN invoice['Date'].any_date END AS invoice_date,
        invoice['Memo/Description'].text AS memo,
        regexp_replace(replace(invoice['Num'].text, ',', ''), '^(\d+)\.0+$', '\1') AS num,
        coalesce(invoice['Invoiced'].money, 0) AS invoiced, coalesce(c['Paid'].money, 0) AS paid
    FROM entries
    WINDOW kept AS (PARTITION BY upload_id ORDER BY row_no)
    QUALIFY NOT lag(paired, 1, false) OVER kept AND NOT (cells[1] IS NOT NULL AND lead(paired, 1, true) OVER kept)
)
SELECT *, round(paid * 0.07, 2)::DECIMAL(15, 2) AS comm_amount,
    (SELECT first(sales_rep ORDER BY territory_id) FROM territory_accounts
        WHERE source = 'payment' AND customer_field = 'Client Name' AND account = client_name
            AND rev_date BETWEEN valid_from AND coalesce(valid_until, 'infinity')) AS sales_rep
FROM records
