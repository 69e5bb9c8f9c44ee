SELECT upload_id, row_no, last(deleted ORDER BY edited_at, edit_id) AS deleted,
    any_value(sales_rep ORDER BY edited_at DESC, edit_id DESC) AS sales_rep,
    any_value(product_line ORDER BY edited_at DESC, edit_id DESC) AS product_line,
    any_value(customer_key ORDER BY edited_at DESC, edit_id DESC) AS customer_key,
    any_value(rev_date ORDER BY edited_at DESC, edit_id DESC) AS rev_date,
    any_value(sales_amount ORDER BY edited_at DESC, edit_id DESC) AS sales_amount,
    any_value(revenue_amount ORDER BY edited_at DESC, edit_id DESC) AS revenue_amount,
    last(edit_id ORDER BY edited_at, edit_id) AS last_edit_id, count(DISTINCT edit_id) AS edit_count
FROM row_edits
GROUP BY upload_id, row_no
