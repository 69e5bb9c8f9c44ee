SELECT upload_id, row_no, upload.office_id, upload.source, upload.comm_period,
    coalesce(edit.rev_date, line.rev_date) AS rev_date,
    coalesce(edit.sales_rep, line.sales_rep) AS sales_rep,
    coalesce(edit.product_line, line.product_line) AS product_line,
    coalesce(edit.customer_key, line.customer_key) AS customer_key,
    coalesce(edit.sales_amount, line.sales_amount) AS sales_amount,
    coalesce(edit.revenue_amount, line.revenue_amount) AS revenue_amount,
    CASE WHEN line.office_id IS NULL THEN 'added' WHEN edit.deleted IS NULL THEN 'none' ELSE 'edited' END AS correction
FROM map_statement_lines AS line
FULL JOIN stream_edit_state AS edit USING (upload_id, row_no)
JOIN dated_uploads AS upload USING (upload_id)
WHERE edit.deleted IS NOT TRUE AND upload_id IN (SELECT upload_id FROM map_statement_lines)
