WITH sold AS (
    SELECT sales_rep, make_date(plan_year, plan_month, 1) AS first_day, sales FROM rep_months WHERE line_count > 0
), calendar AS (
    SELECT sales_rep, min(first_day) AS since,
        unnest(generate_series(min(first_day), (SELECT max(first_day) FROM sold), INTERVAL 1 MONTH))::DATE AS shown
    FROM sold
    GROUP BY sales_rep
), aged AS (
    SELECT *, date_diff('month', first_day, shown) AS age FROM calendar JOIN sold USING (sales_rep)
)
SELECT sales_rep, strftime(shown, '%Y-%m') AS rev_period, sum(if(age = 0, sales, 0))::DECIMAL(25, 2) AS sales,
    sum(if(age BETWEEN 0 AND month(shown) - 1, sales, 0))::DECIMAL(25, 2) AS ytd_sales,
    sum(if(age BETWEEN 0 AND 11, sales, 0))::DECIMAL(25, 2) AS trailing_sales,
    if(date_diff('month', since, shown) >= 12, sum(if(age = 12, sales, 0)), NULL)::DECIMAL(25, 2) AS prior_sales,
    if(prior_sales > 0, sum(if(age = 0, sales, 0))::DOUBLE / prior_sales::DOUBLE - 1, NULL) AS growth
FROM aged
GROUP BY sales_rep, since, shown
