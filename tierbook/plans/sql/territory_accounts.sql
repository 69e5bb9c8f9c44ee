-- Territories with their value trimmed.
SELECT *, regexp_replace(field_value, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS account
FROM territories
