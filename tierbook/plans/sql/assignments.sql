-- The territories that name a customer, a rep and a start; `stop` is the first day that they don't cover.
SELECT territory_id, source, account, sales_rep, valid_from, valid_until, coalesce(valid_until + 1, 'infinity') AS stop
FROM territory_accounts
WHERE source IS NOT NULL AND account IS NOT NULL AND sales_rep IS NOT NULL AND valid_from IS NOT NULL
