-- Balance calls without their copies, with the payload opened and checked.
WITH opened AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document,
           CASE WHEN http_status < 400 THEN document END AS body
    FROM balance_pages
)
SELECT *, body ->> 'rt_cd' AS rt_cd, body ->> 'msg1' AS msg1,
       CASE WHEN http_status IS NULL THEN 'network' WHEN http_status >= 400 THEN 'http'
            WHEN body IS NULL THEN 'bad_json' WHEN rt_cd IS DISTINCT FROM '0' THEN 'bad_code'
            WHEN tr_cont IS NULL THEN 'no_tr_cont' ELSE 'ok' END AS verdict,
       CASE WHEN json_type(body, '$.output1') = 'ARRAY' THEN json_extract(body, '$.output1[*]')
            WHEN len(json_keys(body, '$.output1')) > 0 THEN [json_extract(body, '$.output1')]
            ELSE [] END AS entries,
       CASE json_type(body, '$.output2') WHEN 'ARRAY' THEN json_extract(body, '$.output2[0]')
            ELSE json_extract(body, '$.output2') END AS summary
FROM opened
