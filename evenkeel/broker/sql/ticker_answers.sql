-- The last successful answer on how much of a ticker a request may sell, or buy at market.
SELECT request_id, ticker, call_kind AS required_transaction,
       integer_text(ord_psbl_qty) AS sellable_quantity,
       integer_text(psbl_qty_calc_unpr) AS calc_price,
       integer_text(max_buy_qty) AS broker_quantity
FROM order_capacity
WHERE rt_cd = '0' AND (call_kind = 'sell' OR call_kind = 'buy' AND ord_dvsn = '01')
QUALIFY row_number() OVER (PARTITION BY request_id, ticker, call_kind ORDER BY call_id DESC) = 1
