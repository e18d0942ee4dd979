-- Each load's summed and worst gap to the targets, beside the load before.
SELECT account_id, update_dt, count(*) AS line_count, sum(gap) AS total_drift, max(gap) AS max_drift,
       first(ticker ORDER BY gap DESC, ticker) AS worst_ticker,
       lag(sum(gap)) OVER account AS previous_drift,
       (trade_date - lag(trade_date) OVER account)::INT AS days_since_previous
FROM (SELECT *, abs(current_pct - weight * 100) AS gap FROM trade_log_migration)
GROUP BY account_id, update_dt, trade_date
WINDOW account AS (PARTITION BY account_id ORDER BY update_dt)
