WITH RECURSIVE departed AS (
    SELECT sales_rep FROM assignments GROUP BY ALL HAVING max(stop) <= DATE '2025-12-31'
), successors AS (
    SELECT DISTINCT ON (giver.sales_rep) giver.sales_rep, taker.sales_rep AS successor
    FROM assignments AS giver JOIN assignments AS taker USING (source, account)
    WHERE taker.valid_from = giver.stop AND taker.sales_rep <> giver.sales_rep
        AND giver.sales_rep IN (SELECT sales_rep FROM departed)
    GROUP BY giver.sales_rep, taker.sales_rep
    ORDER BY count(*) DESC, successor
), chains (sales_rep, heir, visited) AS (
    SELECT sales_rep, successor, [sales_rep] FROM successors
    UNION ALL
    SELECT chains.sales_rep, successor, list_append(visited, heir)
    FROM chains JOIN successors ON successors.sales_rep = heir
    WHERE NOT list_contains(visited, heir)
)
SELECT sales_rep, successor, heir, len(visited)::INT AS hops
FROM departed
LEFT JOIN successors USING (sales_rep)
LEFT JOIN (SELECT * FROM chains WHERE heir NOT IN (SELECT sales_rep FROM departed)) USING (sales_rep)
