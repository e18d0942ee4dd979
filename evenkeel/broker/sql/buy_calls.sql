-- Successful per-ticker buy inquiries without their copies; unreadable amounts are 0.
SELECT DISTINCT call_id, request_id, ticker, ord_dvsn,
       coalesce(integer_text(nrcvb_buy_amt), 0) AS limit_amount,
       coalesce(integer_text(ord_psbl_cash), 0) AS settled,
       coalesce(integer_text(ruse_psbl_amt), 0) AS reusable,
       coalesce(integer_text(max_buy_qty), 0) AS quantity,
       coalesce(integer_text(psbl_qty_calc_unpr), 0) AS price
FROM order_capacity WHERE call_kind = 'buy' AND rt_cd = '0'
