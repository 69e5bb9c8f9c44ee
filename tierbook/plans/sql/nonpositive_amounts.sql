SELECT upload_id, row_no, num, customer, transaction_type, amount_line,
    CASE WHEN amount_line < 0 THEN 'negative' WHEN c['Amount line'].money = 0 THEN 'zero' ELSE 'unreadable' END AS reason
FROM load_ledger JOIN data_rows USING (upload_id, row_no)
WHERE amount_line <= 0
