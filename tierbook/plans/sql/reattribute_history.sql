SELECT DISTINCT ON (line_id) line_id, line.sales_rep AS stored_rep, territory_id, territory.sales_rep AS territory_rep,
    CASE WHEN territory_rep IS NULL THEN 'unmatched' WHEN stored_rep IS NULL THEN 'assigned'
        WHEN stored_rep = territory_rep THEN 'same' ELSE 'moved' END AS outcome
FROM master_lines AS line
LEFT JOIN territory_accounts AS territory ON territory.source = line.source
    AND ltrim(account, '0') = ltrim(regexp_replace(customer_key, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '0')
    AND rev_date BETWEEN valid_from AND coalesce(valid_until, 'infinity')
WHERE line.source NOT IN ('report', 'ledger', 'project')
ORDER BY territory_id
