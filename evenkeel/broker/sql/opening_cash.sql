-- The readable figures of the balances fetched before any order.
SELECT * FROM cash_breakdown WHERE phase = 'before' AND bad_field IS NULL
