-- The holdings that an account's latest plan sells off.
SELECT account_id, ticker, request_id, stock_nm, required_quantity, current_value, current_pct
FROM rebalance_plan JOIN ready_requests USING (request_id, account_id)
WHERE is_newest AND is_liquidation
