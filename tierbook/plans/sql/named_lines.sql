-- The stored lines with their customer's name collapsed and lower-cased, null if blank.
SELECT *, nullif(lower(trim(regexp_replace(customer, '[\s\v\x85\p{Z}]+', ' ', 'g'), ' ')), '') AS customer_name
FROM master_lines
