-- The plan of each retirement account's latest request that is ready and may run.
SELECT account_id, ticker, request_id, plan_order + 1 AS line_no, coalesce(stock_nm, '') AS stock_nm,
       coalesce(category_1, '') AS category_1, coalesce(required_transaction, '') AS required_transaction,
       required_quantity::VARCHAR AS required_quantity, weight, target_value
FROM rebalance_plan JOIN ready_requests USING (request_id, account_id)
LEFT JOIN trading_days ON calendar_date = kst_date(requested_at)
WHERE is_irp AND (is_force OR is_test OR is_trading_day)
QUALIFY rank() OVER (PARTITION BY account_id ORDER BY requested_at DESC, request_id DESC) = 1
