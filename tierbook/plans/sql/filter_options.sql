WITH choices (list_name, path) AS (
    SELECT 'commission_rep', [sales_rep] FROM priced_lines
    UNION SELECT 'commission_year', [sales_rep, comm_year::VARCHAR] FROM priced_lines
    UNION SELECT 'commission_line', [sales_rep, comm_year::VARCHAR, product_line] FROM priced_lines
    UNION SELECT 'performance_rep', [rev_year::VARCHAR, sales_rep] FROM priced_lines
    UNION SELECT 'performance_line', [rev_year::VARCHAR, sales_rep, line_key] FROM priced_lines
    UNION SELECT 'history_rep', [source, sales_rep] FROM priced_lines
    UNION SELECT 'history_state', [source, state] FROM priced_lines
    UNION SELECT 'history_contract', [source, contract] FROM priced_lines
    UNION SELECT 'objective_year', [plan_year::VARCHAR] FROM rep_objectives
)
SELECT list_name, array_pop_back(path)[1] AS parent1, array_pop_back(path)[2] AS parent2, path[-1] AS option_value,
    if(list_name = 'objective_year',
        row_number() OVER (PARTITION BY list_name ORDER BY option_value DESC),
        row_number() OVER (PARTITION BY list_name, parent1, parent2 ORDER BY option_value)) AS position
FROM choices
WHERE list_count(path) = len(path)
