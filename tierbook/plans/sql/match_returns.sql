SELECT DISTINCT ON (returned.line_id) returned.line_id, sale.line_id AS sale_line_id,
    (returned.rev_date - sale.rev_date)::INT AS days_between,
    if(sale.line_id IS NULL, NULL, returned.sales_rep IS NOT DISTINCT FROM sale.sales_rep) AS same_rep,
    returned.comm_period[:4] = sale.comm_period[:4] AS same_year
FROM master_lines AS returned
LEFT JOIN master_lines AS sale ON sale.sales_amount > 0 AND sale.source = returned.source
    AND sale.customer_key = returned.customer_key AND sale.item_code = returned.item_code
    AND sale.rev_date <= returned.rev_date
WHERE returned.sales_amount < 0
ORDER BY sale.sales_amount = -returned.sales_amount DESC, sale.rev_date DESC, sale.line_id DESC
