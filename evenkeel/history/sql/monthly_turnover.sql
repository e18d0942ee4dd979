-- What each account bought and sold per month, relative to what it held.
SELECT account_id, date_trunc('month', trade_date)::DATE AS month_start, count(DISTINCT update_dt) AS loads,
       sum(if(direction = 1, traded_value, 0)) AS bought_value,
       sum(if(direction = -1, traded_value, 0)) AS sold_value, sum(current_value) / loads AS mean_holdings,
       CASE WHEN mean_holdings > 0 THEN least(bought_value, sold_value) / mean_holdings END AS turnover
FROM trade_log_migration GROUP BY account_id, month_start
