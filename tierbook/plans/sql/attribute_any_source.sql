SELECT DISTINCT ON (line_id) line_id, line.sales_rep, territory_id, territory.source AS territory_source,
    territory.sales_rep AS territory_rep
FROM master_lines AS line
LEFT JOIN territory_accounts AS territory
    ON account <> '' AND account = regexp_replace(customer, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
WHERE line.source = 'ledger'
ORDER BY territory_id
