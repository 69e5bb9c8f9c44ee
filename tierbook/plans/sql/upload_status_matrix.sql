SELECT (rank() OVER (ORDER BY product_line NULLS LAST))::INT AS position, product_line,
    coalesce(COLUMNS(* EXCLUDE (product_line)), false) AS "\0"
FROM upload_status
