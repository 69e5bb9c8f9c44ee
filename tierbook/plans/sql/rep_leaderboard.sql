WITH years AS (
    SELECT plan_year, sales_rep, sum(sales)::DECIMAL(25, 2) AS sales, sum(objective)::DECIMAL(25, 2) AS objective,
        (count(*) FILTER (objective > 0 AND objective <= sales))::INT AS months_met
    FROM rep_months
    GROUP BY plan_year, sales_rep
)
SELECT plan_year, sales_rep, sales, objective,
    round((sales * 10000000)::HUGEINT // (objective * 100)::HUGEINT * 0.001, 2)::DECIMAL(25, 2) AS attainment,
    rank() OVER (PARTITION BY plan_year ORDER BY attainment DESC) AS place, months_met
FROM years
WHERE objective > 0
