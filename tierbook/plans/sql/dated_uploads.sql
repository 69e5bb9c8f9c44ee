-- Uploads with their periods, their place in upload order, and whether they have all required headers.
SELECT *,
    strftime(strptime(period_year || period_month, '%Y%B'), '%Y-%m') AS comm_period,
    strptime(rev_year || rev_month, '%Y%B')::DATE AS chosen_rev_date,
    row_number() OVER (ORDER BY uploaded_at, upload_id) AS turn,
    upload_id NOT IN (SELECT upload_id FROM lacking_headers) AS complete
FROM uploads
