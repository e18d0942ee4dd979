-- What each account's holdings earned from one trading day to the next, beside its target weights.
WITH days AS (
    SELECT account_id, calendar_date AS value_date, max(update_dt) AS update_dt,
           lead(calendar_date) OVER (PARTITION BY account_id ORDER BY calendar_date) AS next_date
    FROM loads JOIN trading_days ON trade_date <= calendar_date
    WHERE is_trading_day AND calendar_date <= (SELECT max(trade_date) FROM loads) GROUP BY account_id, calendar_date
), held AS (
    SELECT account_id, update_dt, ticker, sum(after_quantity) AS quantity, max(weight) AS weight
    FROM trade_log_migration GROUP BY ALL
), steps AS (
    SELECT account_id, value_date,
           sum(quantity * b.current_price) FILTER (quantity > 0) / sum(quantity * a.current_price) FILTER (quantity > 0) AS gain,
           sum(weight * b.current_price / a.current_price) FILTER (weight > 0) / sum(weight) FILTER (weight > 0) AS target
    FROM (SELECT *, value_date + INTERVAL 15 HOUR AS day_end, next_date + INTERVAL 15 HOUR AS next_end
          FROM days JOIN held USING (account_id, update_dt) WHERE next_date IS NOT NULL) d
    ASOF JOIN usable_quotes a ON a.ticker = d.ticker AND d.day_end > a.quoted_at
    ASOF JOIN usable_quotes b ON b.ticker = d.ticker AND d.next_end > b.quoted_at
    GROUP BY ALL HAVING gain + target IS NOT NULL
), levels AS (
    SELECT *, product(gain) OVER (PARTITION BY account_id ORDER BY value_date) AS level FROM steps
)
SELECT account_id, count(*) AS day_count, product(gain) AS growth, product(target) AS target_growth,
       round(stddev_samp(gain - target), 8) AS tracking_error, round(max(1 - level / peak), 8) AS max_drawdown
FROM (SELECT *, greatest(1, max(level) OVER (PARTITION BY account_id ORDER BY value_date)) AS peak FROM levels)
GROUP BY account_id
