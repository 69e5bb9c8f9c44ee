WITH loaded AS (
    SELECT DISTINCT office_id, source, date_trunc('month', rev_date)::DATE AS first_day
    FROM master_lines
    WHERE rev_date IS NOT NULL
), lacking AS (
    SELECT office_id, source,
        unnest(generate_series(min(first_day), (SELECT max(first_day) FROM loaded), INTERVAL 1 MONTH))::DATE AS lacked
    FROM loaded
    GROUP BY office_id, source
    EXCEPT
    SELECT * FROM loaded
)
SELECT office_id, source, strftime(min(lacked), '%Y-%m') AS first_month, strftime(max(lacked), '%Y-%m') AS last_month,
    count(*)::INT AS month_count, max(lacked) = (SELECT max(first_day) FROM loaded) AS is_open
FROM (
    SELECT *, year(lacked) * 12 + month(lacked) - row_number() OVER (PARTITION BY office_id, source ORDER BY lacked) AS run
    FROM lacking
)
GROUP BY office_id, source, run
