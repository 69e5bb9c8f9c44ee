WITH entries AS (
    SELECT plan_year, product_line, sales_rep, false AS is_subtotal, threshold, plan_month, objective, NULL AS if_none
    FROM rep_objectives
    LEFT JOIN (SELECT DISTINCT ON (plan_year, product_line, sales_rep) * FROM tier_thresholds ORDER BY threshold_id)
        USING (plan_year, product_line, sales_rep)
    UNION ALL
    SELECT plan_year, product_line, 'Sub-Total', true, NULL, plan_month, objective, 0 FROM rep_objectives
)
SELECT plan_year,
    row_number() OVER (PARTITION BY plan_year ORDER BY product_line NULLS LAST, is_subtotal, sales_rep NULLS LAST) AS position,
    product_line, sales_rep, is_subtotal, threshold,
    sum(if(plan_month = 1, objective, if_none))::DECIMAL(25, 2) AS january,
    sum(if(plan_month = 2, objective, if_none))::DECIMAL(25, 2) AS february,
    sum(if(plan_month = 3, objective, if_none))::DECIMAL(25, 2) AS march,
    sum(if(plan_month = 4, objective, if_none))::DECIMAL(25, 2) AS april,
    sum(if(plan_month = 5, objective, if_none))::DECIMAL(25, 2) AS may,
    sum(if(plan_month = 6, objective, if_none))::DECIMAL(25, 2) AS june,
    sum(if(plan_month = 7, objective, if_none))::DECIMAL(25, 2) AS july,
    sum(if(plan_month = 8, objective, if_none))::DECIMAL(25, 2) AS august,
    sum(if(plan_month = 9, objective, if_none))::DECIMAL(25, 2) AS september,
    sum(if(plan_month = 10, objective, if_none))::DECIMAL(25, 2) AS october,
    sum(if(plan_month = 11, objective, if_none))::DECIMAL(25, 2) AS november,
    sum(if(plan_month = 12, objective, if_none))::DECIMAL(25, 2) AS december,
    sum(objective)::DECIMAL(25, 2) AS annual_objective
FROM entries
GROUP BY plan_year, product_line, sales_rep, is_subtotal, threshold
