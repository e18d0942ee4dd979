-- Every account's newest plan, summed up.
SELECT account_id, request_id, requested_at, count(*) AS plan_rows,
       count(*) FILTER (side = 'buy') AS buys, count(*) FILTER (side = 'sell') AS sells,
       sum(if(side = 'buy', required_quantity * current_price, 0)) AS buy_value,
       sum(if(side = 'sell', required_quantity * current_price, 0)) AS sell_value
FROM (SELECT *, if(required_quantity > 0, required_transaction, NULL) AS side FROM rebalance_plan)
JOIN ready_requests USING (request_id, account_id)
WHERE is_newest GROUP BY ALL
