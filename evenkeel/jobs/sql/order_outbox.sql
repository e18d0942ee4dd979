-- The sent orders of completed runs, as the broker's request records.
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY required_transaction DESC, plan_order))::INT AS send_no,
       required_transaction AS side, prefix AS cano, postfix AS acnt_prdt_cd, ticker AS pdno,
       '01' AS ord_dvsn, requested_quantity::VARCHAR AS ord_qty, '0' AS ord_unpr,
       CASE WHEN side = 'buy'
             AND row_number() OVER (PARTITION BY request_id, required_transaction ORDER BY plan_order) = 1
             AND request_id IN (SELECT request_id FROM rebalance_plan WHERE required_transaction = 'sell')
            THEN sell_to_buy_wait_seconds ELSE 0 END AS wait_seconds
FROM rebalance_run JOIN rebalance_result USING (request_id) JOIN ready_requests USING (request_id)
WHERE outcome = 'completed' AND requested_quantity > 0
