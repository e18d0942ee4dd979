-- Each usable balance against the broker's own totals and buy limit.
WITH stocks AS (
    SELECT request_id,
           trunc(coalesce(sum(current_value) FILTER (ticker <> 'CASH'), 0))::BIGINT AS stock_value
    FROM total_balance GROUP BY request_id
)
SELECT request_id, account_id, prvs_rcdl_excc_amt AS cash, stock_value,
       nxdy_excc_amt - dnca_tot_amt AS d1_increase, cash - nxdy_excc_amt AS d2_increase,
       cash - dnca_tot_amt AS total_increase, scts_evlu_amt + cash - tot_evlu_amt AS identity_gap,
       stock_value - scts_evlu_amt AS stock_gap, stock_value + cash - tot_evlu_amt AS total_gap,
       limit_amount, limit_amount <= cash AS limit_ok,
       CASE WHEN cash = 0 AND limit_amount = 0 AND stock_value = 0 AND tot_evlu_amt = 0 THEN 'all_zero'
            WHEN cash = 0 AND limit_amount = 0 AND stock_value > 0 THEN 'stocks_without_cash' END AS warning
FROM run_requests JOIN stocks USING (request_id) JOIN opening_cash USING (request_id)
JOIN buy_limit USING (request_id)
WHERE call_kind = 'opening'
