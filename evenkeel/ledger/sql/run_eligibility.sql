-- Whether each request may run.
SELECT request_id, account_id,
       CASE WHEN is_force THEN 'force' WHEN is_test THEN 'test'
            WHEN is_trading_day IS NOT TRUE THEN 'market_closed'
            WHEN is_irp IS NOT TRUE AND is_blocked THEN 'already_run' ELSE 'due' END AS reason,
       reason IN ('force', 'test', 'due') AS should_run,
       should_run AND NOT is_test AND is_irp IS NOT TRUE AS writes_log
FROM requests JOIN run_gate USING (request_id, account_id)
LEFT JOIN account_register USING (account_id)
LEFT JOIN trading_days ON calendar_date = kst_date(requested_at)
