-- The accounts whose last run died, and whether they may run again.
WITH unrecovered AS (
    SELECT account_id, first(run_id ORDER BY started_at DESC, run_id DESC) AS run_id,
           max(started_at) AS started_at, count(*) AS stale_runs,
           (SELECT max(update_dt) FROM log_entries) AS moment
    FROM run_classification dead
    WHERE run_state = 'stale' AND NOT EXISTS (
        SELECT 1 FROM run_classification good
        WHERE good.account_id = dead.account_id AND good.run_state IN ('finished', 'legacy')
          AND good.last_at >= dead.started_at)
    GROUP BY account_id
), blocked AS (
    SELECT account_id FROM unrecovered JOIN known_entries entry USING (account_id)
    WHERE update_dt::DATE >= kst_date(moment) - 6
    GROUP BY account_id, moment, entry.run_id
    HAVING bool_or(is_finish) OR entry.run_id IS NULL
        OR min(update_dt) FILTER (run_status = 'started') > moment - INTERVAL 30 MINUTE
)
SELECT account_id, run_id, started_at, stale_runs, date_sub('minute', started_at, moment) AS stale_minutes,
       CASE WHEN is_trading_day IS NOT TRUE THEN 'market_closed'
            WHEN account_id IN (SELECT account_id FROM blocked) THEN 'blocked' ELSE 'retry' END AS action
FROM unrecovered LEFT JOIN trading_days ON calendar_date = kst_date(moment)
