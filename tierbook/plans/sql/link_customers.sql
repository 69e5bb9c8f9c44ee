WITH RECURSIVE accounts AS (
    SELECT source, customer_key, min(line_id) AS account, coalesce(sum(sales_amount), 0) AS sales,
        list(DISTINCT customer_name) AS names
    FROM named_lines
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
), uses AS (
    SELECT account, unnest(names) AS name FROM accounts
), reached (account, other) AS (
    SELECT account, account FROM accounts
    UNION
    SELECT reached.account, there.account
    FROM reached JOIN uses AS here ON here.account = other JOIN uses AS there USING (name)
)
SELECT own.source, own.customer_key, min(other) AS cluster_id, count(*) AS cluster_accounts,
    sum(linked.sales)::DECIMAL(25, 2) AS cluster_sales
FROM accounts AS own JOIN reached USING (account) JOIN accounts AS linked ON linked.account = other
GROUP BY ALL
