-- For each date, whether orders may be placed and when they next may.
WITH days AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS day
    FROM listed_days
), open_days AS (
    SELECT calendar_date FROM listed_days WHERE opnd_yn = 'Y' AND sttl_day_yn = 'Y'
)
SELECT day AS calendar_date,
       day IN (SELECT calendar_date FROM listed_days) AS is_listed,
       day IN (SELECT calendar_date FROM open_days) AS is_trading_day,
       (SELECT min(o.calendar_date) FROM open_days o WHERE o.calendar_date > day) AS next_trading_day
FROM days
