-- What is left of each buy limit after whole shares, and which day's cash it matches.
SELECT call_id, request_id, ticker, ord_dvsn,
       CASE WHEN rest IS NOT NULL THEN quantity * price END AS order_value, rest AS residual,
       CASE WHEN price = 0 THEN 0 ELSE rest / price END AS residual_ratio,
       CASE WHEN dnca_tot_amt IS NOT NULL THEN concat_ws(',',
           CASE WHEN dnca_tot_amt = limit_amount + reusable THEN 'D+0' END,
           CASE WHEN nxdy_excc_amt = limit_amount + reusable THEN 'D+1' END,
           CASE WHEN prvs_rcdl_excc_amt = limit_amount + reusable THEN 'D+2' END) END AS matched_days
FROM (SELECT *, try(limit_amount - quantity * price) AS rest FROM buy_calls)
LEFT JOIN opening_cash USING (request_id)
