WITH report_rows AS (
    SELECT upload_id, row_no, comm_period, cells,
        count(cells[1]) OVER (PARTITION BY upload_id ORDER BY row_no) AS run,
        lag(cells[1]) OVER (PARTITION BY upload_id ORDER BY row_no) AS cell_above
    FROM dated_uploads JOIN trimmed_rows USING (upload_id)
    WHERE layout = 'paged' AND list_any_value(cells) IS NOT NULL
), runs AS (
    SELECT *,
        CASE WHEN cells[1] IS NULL AND count(*) OVER (PARTITION BY upload_id, run, cells[1] IS NULL) >= 3
            THEN row_number() OVER (PARTITION BY upload_id, run, cells[1] IS NULL ORDER BY row_no) END AS banner_row
    FROM report_rows
), months AS (
    SELECT upload_id, date_trunc('month', arg_min(
        try_strptime(regexp_extract(list_any_value(cells), '^\d\d?/\d\d?/\d{4}'), '%m/%d/%Y'), row_no))::DATE AS rev_date
    FROM runs
    WHERE banner_row = 3
    GROUP BY ALL
), body AS (
    SELECT *,
        replace(first_value(cells[1]) OVER (PARTITION BY upload_id ORDER BY row_no), '.00', '') AS rep_code,
        lead(cells[1]) OVER (PARTITION BY upload_id ORDER BY row_no) AS address
    FROM runs
    WHERE (banner_row <= 3 OR cells[1] LIKE 'Total%' OR cells[1] LIKE 'Name%' OR cell_above LIKE 'Name%') IS NOT TRUE
), amounts AS (
    SELECT upload_id, row_no, list(money ORDER BY place) AS money
    FROM sheet_cells
    WHERE place BETWEEN 2 AND 6
    GROUP BY ALL
    HAVING count(*) = 5
)
SELECT upload_id, row_no, comm_period, rev_date, cells[1] AS client_name, cells[2] AS invoice_no, cells[3] AS item_id,
    money[3] AS net_sales_amount, money[4] AS comm_rate, money[5] AS comm_amount, rep_code,
    left(address, 2) AS state, right(address, 5) AS zip, NULL::VARCHAR AS sales_rep
FROM body JOIN amounts USING (upload_id, row_no) LEFT JOIN months USING (upload_id)
