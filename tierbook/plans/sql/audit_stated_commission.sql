SELECT line_id, source, comm_period, revenue_amount,
    round(sales_amount::DECIMAL(25, 2) * stated_rate, 2)::DECIMAL(25, 2) AS expected_revenue,
    (revenue_amount - expected_revenue)::DECIMAL(25, 2) AS difference
FROM master_lines
WHERE source NOT IN ('ledger', 'payment') AND abs(difference) > 0.01
