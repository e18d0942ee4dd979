-- Planned buying and selling per day and ticker.
WITH firsts AS (
    SELECT request_id, kst_date(requested_at) AS plan_date
    FROM ready_requests JOIN run_eligibility USING (request_id, account_id)
    WHERE should_run AND NOT is_test
    QUALIFY row_number() OVER (PARTITION BY account_id, plan_date ORDER BY requested_at, request_id) = 1
)
SELECT plan_date, ticker,
       count(*) FILTER (required_transaction = 'buy') AS buyers,
       count(*) FILTER (required_transaction = 'sell') AS sellers,
       sum(if(required_transaction = 'buy', required_quantity, 0))::BIGINT AS buy_quantity,
       sum(if(required_transaction = 'sell', required_quantity, 0))::BIGINT AS sell_quantity,
       buy_quantity - sell_quantity AS net_quantity,
       sum(if(is_liquidation, required_quantity, 0))::BIGINT AS liquidation_quantity
FROM firsts JOIN rebalance_plan USING (request_id)
WHERE required_quantity > 0 GROUP BY plan_date, ticker
