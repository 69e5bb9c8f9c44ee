WITH visible AS (
    SELECT user_id, false AS sees_all, line.*
    FROM user_access JOIN priced_lines AS line USING (sales_rep)
    WHERE lower(permission) = 'user'
    UNION ALL
    SELECT user_id, true, line.* FROM user_access JOIN priced_lines AS line ON lower(permission) <> 'user'
)
SELECT user_id, comm_year, sees_all, count(*) AS line_count, coalesce(sum(sales_amount), 0)::DECIMAL(25, 2) AS sales,
    coalesce(sum(revenue_amount), 0)::DECIMAL(25, 2) AS revenue, coalesce(sum(tier1_amount), 0)::DECIMAL(25, 2) AS tier1
FROM visible
GROUP BY ALL
