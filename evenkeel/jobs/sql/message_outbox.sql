-- The chat message of every request that sends one.
WITH texts AS (
    SELECT request_id, 'report' AS message_kind, title, message
    FROM rebalance_run JOIN rebalance_message USING (request_id) WHERE outcome IN ('completed', 'tested')
    UNION ALL
    SELECT request_id, 'plan', NULL, message
    FROM rebalance_run JOIN manual_plan_message USING (request_id) WHERE outcome = 'planned'
)
SELECT request_id, account_id, account_type, requested_at, message_kind,
       coalesce(title, format('[{}] IRP 리밸런싱 플랜 생성', account_type)) AS title, message
FROM texts JOIN ready_requests USING (request_id)
