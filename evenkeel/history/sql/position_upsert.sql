-- The open positions of each account's latest load.
SELECT account_id, ticker, sum(after_quantity) AS quantity, max(weight) AS weight,
       max(current_price) AS last_price, update_dt AS as_of
FROM trade_log_migration JOIN loads USING (account_id, update_dt) WHERE next_dt IS NULL
GROUP BY account_id, ticker, update_dt HAVING sum(after_quantity) <> 0 OR max(weight) <> 0
