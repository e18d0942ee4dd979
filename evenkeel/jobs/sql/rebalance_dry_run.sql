-- What each order could be when nothing is sold or spent.
SELECT request_id, ticker, transaction_order, required_transaction, required_quantity,
       CASE WHEN required_transaction = 'sell' THEN sellable_quantity
            WHEN limit_amount IS NULL OR calc_price IS NULL THEN NULL
            WHEN limit_amount <= 0 OR calc_price <= 0 THEN 0
            ELSE trunc(limit_amount * buy_cash_safety_ratio / calc_price)::BIGINT END AS enable_quantity,
       CASE WHEN enable_quantity IS NOT NULL
            THEN greatest(0, least(required_quantity, enable_quantity)) END AS possible_quantity,
       0::BIGINT AS requested_quantity, 0::BIGINT AS filled_quantity, 'test_mode' AS skipped_reason
FROM order_inputs JOIN buy_limit USING (request_id) WHERE call_kind = 'opening'
