-- How many shares a single buy could take from D+2 cash.
SELECT request_id, ticker, prvs_rcdl_excc_amt AS cash, calc_price,
       CASE WHEN cash IS NULL OR calc_price IS NULL OR is_valid IS NOT TRUE THEN NULL
            WHEN cash <= 0 OR calc_price <= 0 THEN 0
            ELSE trunc(cash * buy_cash_safety_ratio / calc_price)::BIGINT END AS enable_quantity,
       broker_quantity, enable_quantity > broker_quantity AS exceeds_broker
FROM run_requests JOIN ticker_answers USING (request_id)
LEFT JOIN policy_resolve USING (account_id) LEFT JOIN opening_cash USING (request_id)
WHERE required_transaction = 'buy'
