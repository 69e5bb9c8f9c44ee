-- Sheet rows with trimmed cells, blank ones as null.
SELECT upload_id, row_no,
    [nullif(regexp_replace(cell, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '') FOR cell IN cells] AS cells
FROM statement_rows
