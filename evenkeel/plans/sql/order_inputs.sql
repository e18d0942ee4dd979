-- The plan's buys and sells of accounts that place orders, with the broker's last answers.
WITH answers AS (
    SELECT request_id, ticker, rt_cd IS NOT DISTINCT FROM '0' AS accepted, msg1 FROM order_responses
    QUALIFY row_number() OVER (PARTITION BY request_id, ticker ORDER BY call_id DESC) = 1
)
SELECT request_id, ticker, plan_order AS transaction_order, required_transaction, required_quantity,
       is_test, buy_cash_safety_ratio, sellable_quantity, calc_price, accepted, msg1
FROM rebalance_plan JOIN ready_requests USING (request_id)
LEFT JOIN ticker_answers USING (request_id, ticker, required_transaction)
LEFT JOIN answers USING (request_id, ticker)
WHERE NOT is_irp AND required_transaction IS NOT NULL
