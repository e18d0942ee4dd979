-- The requests that can be planned, with their account and policy.
SELECT requests.*, sheet_id, total_value, account_type, is_irp, prefix, postfix,
       policy.buffer_cash, policy.sell_to_buy_wait_seconds, policy.buy_cash_safety_ratio,
       row_number() OVER (PARTITION BY account_id ORDER BY requested_at DESC, request_id DESC) = 1 AS is_newest
FROM requests JOIN plan_readiness USING (request_id, account_id)
JOIN broker_accounts USING (account_id) JOIN account_register USING (account_id)
JOIN policy_resolve policy USING (account_id)
WHERE status = 'ready'
