-- Each run's closing cash against what its fills should have left.
WITH filled AS (
    SELECT request_id, count(*) AS orders_filled,
           sum(if(required_transaction = 'buy', -1, 1) * filled_quantity
               * if(current_price = 0, current_value / current_quantity, current_price)) AS inflow
    FROM rebalance_result JOIN (SELECT request_id, ticker, current_quantity FROM rebalance_plan) USING (request_id, ticker)
    WHERE filled_quantity > 0 GROUP BY request_id
), spent AS (
    SELECT request_id, sum(filled_quantity * calc_price)::BIGINT AS amount FROM buy_orders GROUP BY request_id
)
SELECT request_id, account_id, orders_filled, cash_before, cash_before + inflow AS expected_cash, cash_after,
       cash_after - expected_cash AS unexplained_cash, limit_amount - coalesce(amount, 0) AS tracked_limit,
       tracked_limit <= cash_after AS is_cautious
FROM filled JOIN rebalance_totals USING (request_id) JOIN buy_limit USING (request_id)
LEFT JOIN spent USING (request_id)
WHERE call_kind = 'funded'
