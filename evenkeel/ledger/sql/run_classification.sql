-- The state of every logged run, as of the log's last instant.
SELECT account_id, run_id, min(update_dt) FILTER (run_status = 'started') AS started_at,
       min(update_dt) FILTER (is_finish) AS finished_at, max(update_dt) AS last_at, count(*) AS log_rows,
       CASE WHEN run_id IS NULL THEN 'legacy' WHEN finished_at IS NOT NULL THEN 'finished'
            WHEN started_at > (SELECT max(update_dt) FROM log_entries) - INTERVAL 30 MINUTE THEN 'running'
            WHEN started_at IS NOT NULL THEN 'stale' ELSE 'unmarked' END AS run_state
FROM known_entries GROUP BY account_id, run_id
