-- Each account's requests, taken one at a time against what the earlier ones logged.
WITH RECURSIVE facts AS (
    SELECT request_id, account_id, requested_at, is_test, coalesce(is_irp, false) AS is_irp, status,
           reason AS eligibility, should_run, lines, sent, filled, lacks_capacity,
           row_number() OVER (PARTITION BY account_id ORDER BY requested_at, request_id) AS turn
    FROM requests JOIN plan_readiness USING (request_id, account_id)
    JOIN run_eligibility USING (request_id, account_id) LEFT JOIN account_register USING (account_id)
    LEFT JOIN (SELECT request_id, count(*) AS lines, count(*) FILTER (requested_quantity > 0) AS sent,
                      count(*) FILTER (filled_quantity > 0) AS filled,
                      bool_or(skipped_reason = 'no_capacity') AS lacks_capacity
               FROM rebalance_result GROUP BY request_id) USING (request_id)
), taken(account_id, turn, outcome, completed_at, failed_at) AS (
    SELECT DISTINCT account_id, 0::BIGINT, NULL::VARCHAR, NULL::TIMESTAMP, NULL::TIMESTAMP FROM facts
    UNION ALL
    SELECT f.account_id, f.turn,
           CASE WHEN status IN ('bad_account', 'bad_policy', 'no_sheet', 'bad_sheet') THEN 'rejected'
                WHEN NOT should_run THEN 'skipped'
                WHEN eligibility = 'due' AND (completed_at::DATE >= kst_date(requested_at) - 6
                                              OR failed_at > requested_at - INTERVAL 30 MINUTE) THEN 'skipped'
                WHEN status <> 'ready' OR lacks_capacity THEN 'failed'
                WHEN is_irp THEN 'planned' WHEN is_test THEN 'tested' ELSE 'completed' END AS became,
           if(became = 'completed', requested_at, completed_at),
           if(became = 'failed' AND NOT is_irp AND NOT is_test, requested_at, failed_at)
    FROM taken t JOIN facts f ON f.account_id = t.account_id AND f.turn = t.turn + 1
)
SELECT request_id, account_id, outcome,
       CASE WHEN outcome = 'skipped' THEN if(should_run, 'already_run', eligibility)
            WHEN outcome IN ('rejected', 'failed') THEN replace(status, 'ready', 'no_capacity') END AS reason,
       CASE WHEN outcome = 'completed' THEN lines + 2
            WHEN outcome = 'failed' AND NOT is_irp AND NOT is_test THEN 1 ELSE 0 END AS rows_logged,
       if(outcome = 'completed', sent, 0) AS orders_sent,
       if(outcome = 'completed', filled, 0) AS orders_filled
FROM facts JOIN taken USING (account_id, turn)
