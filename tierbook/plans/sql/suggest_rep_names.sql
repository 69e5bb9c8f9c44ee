WITH misspelt AS (
    SELECT DISTINCT sales_rep AS unknown_name, lower(trim(regexp_replace(sales_rep, '[\s\v\x85\p{Z}]+', ' ', 'g'), ' ')) AS typed
    FROM unknown_reps
), rated AS (
    SELECT DISTINCT sales_rep, lower(trim(regexp_replace(sales_rep, '[\s\v\x85\p{Z}]+', ' ', 'g'), ' ')) AS meant
    FROM rep_rates
), nearest AS (
    -- DuckDB measures edits in bytes, so each pair is first rewritten in a one-byte alphabet of its own.
    SELECT unknown_name, sales_rep,
        list_distinct(string_split(typed || meant, '')) AS letters,
        array_to_string(letters, '') AS alphabet,
        array_to_string([chr(place::INT) FOR place IN generate_series(1, len(letters))], '') AS bytes,
        levenshtein(translate(typed, alphabet, bytes), translate(meant, alphabet, bytes)) AS edits
    FROM misspelt JOIN rated ON abs(length(typed) - length(meant)) <= 2
    QUALIFY edits <= 2 AND rank() OVER (PARTITION BY unknown_name ORDER BY edits) = 1
)
SELECT unknown_name, min(sales_rep) AS suggested_rep, min(edits)::INT AS distance, count(sales_rep) AS tied_names
FROM misspelt LEFT JOIN nearest USING (unknown_name)
GROUP BY ALL
