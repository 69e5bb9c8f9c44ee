WITH owners AS (
    SELECT source, account, day,
        first(sales_rep ORDER BY territory_id) FILTER (valid_from <= day AND day < stop) AS sales_rep
    FROM (SELECT DISTINCT source, account, unnest([valid_from, valid_until + 1]) AS day FROM assignments)
    JOIN assignments USING (source, account)
    WHERE day IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM owners QUALIFY sales_rep IS DISTINCT FROM lag(sales_rep) OVER (PARTITION BY source, account ORDER BY day)
)
SELECT source, account AS field_value, day AS valid_from,
    lead(day) OVER (PARTITION BY source, account ORDER BY day) - 1 AS valid_until, sales_rep
FROM changes
QUALIFY sales_rep IS NOT NULL
