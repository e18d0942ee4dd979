-- Daily call counts and failure rates for every kind of broker call.
WITH landed(source_table, id, called_at, failed) AS (
    SELECT 'balance_pages', call_id, fetched_at, verdict <> 'ok'
    FROM balance_pages JOIN response_guard USING (call_id)
    UNION ALL SELECT 'order_capacity', call_id, fetched_at, rt_cd IS DISTINCT FROM '0' FROM order_capacity
    UNION ALL SELECT 'order_responses', call_id, fetched_at, rt_cd IS DISTINCT FROM '0' FROM order_responses
    UNION ALL SELECT 'oversea_pages', call_id, fetched_at, rt_cd IS DISTINCT FROM '0' FROM oversea_pages
    UNION ALL SELECT 'price_quotes', quote_id, quoted_at, rt_cd IS DISTINCT FROM '0' FROM price_quotes
)
SELECT source_table, kst_date(utc_time) AS call_date, count(DISTINCT id) AS calls,
       count(*) - calls AS copies, count(DISTINCT id) FILTER (failed) AS failed_calls,
       failed_calls / calls AS failure_rate
FROM (SELECT *, make_timestamp(epoch_us(called_at)) AS utc_time FROM landed)
GROUP BY source_table, call_date
