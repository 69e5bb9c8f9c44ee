SELECT client_name,
    CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' WHEN age >= 0 THEN '0-30'
        ELSE 'early' END AS bucket,
    count(*) AS payment_count, sum(invoiced)::DECIMAL(25, 2) AS invoiced, sum(paid)::DECIMAL(25, 2) AS paid,
    sum(invoiced - paid)::DECIMAL(25, 2) AS unpaid, avg(age) AS mean_days
FROM (SELECT *, rev_date - invoice_date AS age FROM load_payment)
WHERE client_name IS NOT NULL AND age IS NOT NULL
GROUP BY client_name, bucket
