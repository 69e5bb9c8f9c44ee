SELECT line_id, source, row_number() OVER (PARTITION BY source ORDER BY line.sales_rep NULLS LAST, line_id) AS position,
    nullif(sales_rep, '') AS sales_rep, comm_period, rev_date, nullif(customer, '') AS customer,
    nullif(state, '') AS state, nullif(contract, '') AS contract, nullif(invoice_no, '') AS invoice_no,
    nullif(item_code, '') AS item_code, nullif(description, '') AS description,
    format('${}{:,}{}', if(sales_amount < 0, '-', ''), trunc(abs(sales_amount))::BIGINT,
        right(sales_amount::VARCHAR, 3)) AS sales_text,
    format('${}{:,}{}', if(revenue_amount < 0, '-', ''), trunc(abs(revenue_amount))::BIGINT,
        right(revenue_amount::VARCHAR, 3)) AS revenue_text
FROM master_lines AS line
WHERE CASE source
    WHEN 'grouped' THEN state IN ('CA', 'TX', 'NY', 'FL')
    WHEN 'remittance' THEN contract IN ('GPO-A', 'GPO-B')
    ELSE true
END
