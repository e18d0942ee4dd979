-- How many finished or still running runs of the last week block each request.
WITH blocking AS (
    SELECT request_id, run_id, true AS blocks
    FROM requests JOIN known_entries USING (account_id)
    WHERE update_dt <= requested_at AND update_dt::DATE >= kst_date(requested_at) - 6
    GROUP BY request_id, requested_at, run_id
    HAVING bool_or(is_finish) OR run_id IS NULL
        OR min(update_dt) FILTER (run_status = 'started') > requested_at - INTERVAL 30 MINUTE
)
SELECT request_id, account_id, count(blocks) AS blocking_runs, count(blocks) > 0 AS is_blocked
FROM requests LEFT JOIN blocking USING (request_id) GROUP BY request_id, account_id
