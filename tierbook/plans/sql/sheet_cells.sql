-- Every filled cell, with all the ways in which it can be read.
SELECT upload_id, row_no, place, text,
    CASE WHEN regexp_full_match(bare, '[+-]?\d+(\.\d+)?') THEN try_cast(bare AS DECIMAL(15, 2)) END AS money,
    CASE WHEN money IS NOT NULL THEN try_cast(bare AS DECIMAL(30, 17)) END AS unrounded,
    CASE WHEN regexp_full_match(text, '[+-]?\d+(\.\d+)?') THEN try_cast(text AS DECIMAL(30, 17)) END AS number,
    CASE WHEN regexp_full_match(pointed, '[+-]?\d+(\.\d+)?') THEN try_cast(pointed AS DECIMAL(30, 17)) END AS comma_rate,
    CASE WHEN text NOT LIKE '%,%' THEN comma_rate END AS rate,
    CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')::DATE END AS slash_date,
    CASE WHEN regexp_full_match(text, '\d\d?-\d\d?-\d{4}') THEN try_strptime(text, '%m-%d-%Y')::DATE END AS dash_date,
    CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE
        ELSE coalesce(slash_date, dash_date)
    END AS any_date,
    CASE WHEN regexp_full_match(text, '\d+\.0+') THEN split_part(text, '.', 1) ELSE text END AS id
FROM (
    SELECT *, replace(replace(text, '$', ''), ',', '') AS bare, replace(replace(text, '%', ''), ',', '.') AS pointed
    FROM (SELECT upload_id, row_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS text FROM trimmed_rows)
)
WHERE text IS NOT NULL
