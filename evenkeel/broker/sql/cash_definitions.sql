-- Spendable cash by three definitions.
SELECT request_id, dnca_tot_amt + thdt_sll_amt - thdt_buy_amt AS cash_settled,
       integer_text(nrcvb_buy_amt) + integer_text(ruse_psbl_amt) + thdt_sll_amt AS cash_broker,
       prvs_rcdl_excc_amt AS cash_d2, cash_d2 - cash_settled AS idle_cash
FROM opening_cash LEFT JOIN (SELECT * FROM limit_answers WHERE call_kind = 'opening') USING (request_id)
