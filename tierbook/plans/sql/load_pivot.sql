SELECT upload_id, row_no, comm_period, chosen_rev_date AS rev_date, c['Row Labels'].text AS client_name,
    c['Invoice #'].id AS invoice_no, c['Item'].text AS item_id, c['Sum of Net Sales Amount'].money AS net_sales_amount,
    c['CommRate'].money AS comm_rate, c['Sum of Comm $'].money AS comm_amount, 'AGENCY' AS rep_code,
    c['St'].text AS state, c['ZIP Code'].id AS zip, NULL::VARCHAR AS sales_rep
FROM data_rows
WHERE layout = 'pivot' AND list_has_all(map_keys(c), ['St', 'ZIP Code', 'Invoice #', 'Item', 'CommRate'])
