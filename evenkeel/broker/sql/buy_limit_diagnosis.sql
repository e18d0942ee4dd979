-- Whether each request's buy limit is constant.
SELECT request_id, count(*) AS market_calls, count(DISTINCT limit_amount) AS distinct_limits,
       min(limit_amount) AS min_limit, max(limit_amount) AS max_limit, max_limit - min_limit AS spread,
       spread = 0 AS is_constant, any_value(all_kinds) AS distinct_limits_all_kinds,
       bool_and(settled = dnca_tot_amt) AS cash_is_d0
FROM (SELECT *, count(DISTINCT limit_amount) OVER (PARTITION BY request_id) AS all_kinds FROM buy_calls)
LEFT JOIN opening_cash USING (request_id)
WHERE ord_dvsn = '01' GROUP BY request_id
