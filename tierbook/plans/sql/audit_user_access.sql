WITH accounts AS (
    SELECT *, nullif(lower(regexp_replace(email, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')), '') AS address
    FROM user_access
)
SELECT user_id, 'no_email' AS problem FROM accounts WHERE address IS NULL
UNION ALL
SELECT user_id, 'shared_email' FROM accounts QUALIFY count(address) OVER (PARTITION BY address) > 1
UNION ALL
SELECT user_id, 'no_permission' FROM accounts WHERE permission IS NULL
UNION ALL
SELECT user_id, 'unknown_permission' FROM accounts WHERE lower(permission) NOT IN ('admin', 'user')
UNION ALL
SELECT user_id, 'unknown_rep' FROM accounts ANTI JOIN rep_rates USING (sales_rep) WHERE lower(permission) = 'user'
