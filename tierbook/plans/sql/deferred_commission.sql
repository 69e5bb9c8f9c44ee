SELECT line_key, comm_year, shown::INT AS comm_month,
    sum(if(held AND booked = shown, tier2_diff, 0))::DECIMAL(25, 2) AS deferred,
    sum(if(held AND crossing = shown, tier2_diff, 0))::DECIMAL(25, 2) AS released,
    sum(if(crossing IS NULL AND shown = 12, tier2_diff, 0))::DECIMAL(25, 2) AS lapsed,
    sum(if(booked <= shown AND shown < coalesce(crossing, 12), tier2_diff, 0))::DECIMAL(25, 2) AS balance
FROM (
    SELECT line_key, comm_year, comm_month AS booked, crossing, tier2_diff, comm_month < coalesce(crossing, 13) AS held,
        unnest(generate_series(1, 12)) AS shown
    FROM group_months
    WHERE threshold IS NOT NULL
)
GROUP BY ALL
