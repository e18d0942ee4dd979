-- Every account's holdings on every trading day, at that day's last prices.
WITH days AS (
    SELECT account_id, calendar_date AS value_date, max(update_dt) AS update_dt
    FROM loads JOIN trading_days ON trade_date <= calendar_date
    WHERE is_trading_day AND calendar_date <= (SELECT max(trade_date) FROM loads) GROUP BY ALL
), held AS (
    SELECT account_id, update_dt, ticker, sum(after_quantity) AS quantity
    FROM trade_log_migration GROUP BY ALL HAVING quantity <> 0
)
SELECT account_id, value_date, count(quantity) AS holdings,
       count(quantity) - count(current_price) AS unpriced,
       coalesce(sum(quantity * current_price), 0) AS market_value
FROM (SELECT *, value_date + INTERVAL 15 HOUR AS day_end
      FROM days LEFT JOIN held USING (account_id, update_dt)) d
ASOF LEFT JOIN usable_quotes q ON q.ticker = d.ticker AND d.day_end > q.quoted_at
GROUP BY account_id, value_date
