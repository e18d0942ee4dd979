-- Failed balance calls per endpoint, in windows of 30 minutes that start every 10.
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(back) AS window_start, tr_id,
       count(*) AS calls, count(*) FILTER (verdict <> 'ok') AS failed_calls,
       failed_calls >= 3 AND 5 * failed_calls >= calls AS is_alert
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM balance_calls) GROUP BY window_start, tr_id
