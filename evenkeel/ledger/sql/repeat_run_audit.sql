-- The runs that the gate should have stopped.
WITH looked_up AS (
    SELECT account_id, run_id, started_at,
           (SELECT max(update_dt) FROM known_entries entry
            WHERE entry.account_id = run.account_id AND update_dt < run.started_at
              AND (is_finish OR entry.run_id IS NULL)) AS prior_finish_at,
           EXISTS (SELECT 1 FROM started_runs other
                   WHERE other.account_id = run.account_id AND other.started_at < run.started_at
                     AND other.started_at > run.started_at - INTERVAL 30 MINUTE
                     AND (other.finished_at IS NULL OR other.finished_at >= run.started_at)) AS concurrent
    FROM started_runs run
)
SELECT account_id, run_id, started_at, prior_finish_at,
       coalesce(prior_finish_at::DATE >= kst_date(started_at) - 6, false) AS too_soon, concurrent
FROM looked_up WHERE too_soon OR concurrent
