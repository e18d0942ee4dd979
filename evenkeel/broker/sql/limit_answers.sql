-- The last successful answer of each kind on a request's buy limit.
SELECT * FROM order_capacity WHERE rt_cd = '0' AND call_kind IN ('opening', 'funded')
QUALIFY row_number() OVER (PARTITION BY request_id, call_kind ORDER BY call_id DESC) = 1
