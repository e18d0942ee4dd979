-- The runs that had not finished half an hour after their start.
SELECT account_id, run_id, started_at, started_at + INTERVAL 30 MINUTE AS deadline, finished_at,
       if(finished_at IS NULL, 'stale', 'finished_late') AS alert_kind
FROM started_runs
WHERE deadline <= (SELECT max(update_dt) FROM log_entries)
  AND (finished_at IS NULL OR finished_at > deadline)
