SELECT line_id, first_value(line_id) OVER sale AS first_line_id, count(*) OVER sale AS copies,
    comm_period <> first_value(comm_period) OVER sale AS later_period, revenue_amount
FROM master_lines
WINDOW sale AS (
    PARTITION BY office_id, source, customer_key, invoice_no, item_code, rev_date, sales_rep, sales_amount, revenue_amount
    ORDER BY comm_period, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY line_id <> first_line_id
