-- Each planned buy, sized one after another by the cash that is left.
WITH RECURSIVE buys AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY transaction_order) AS turn
    FROM order_inputs WHERE required_transaction = 'buy'
), tracked(request_id, turn, cash_before, enable_quantity, requested_quantity, cash_after) AS (
    SELECT request_id, 0::BIGINT, limit_amount, 0::BIGINT, 0::BIGINT, limit_amount
    FROM buy_limit WHERE call_kind = 'funded'
    UNION ALL
    SELECT b.request_id, b.turn, t.cash_after,
           CASE WHEN t.cash_after IS NULL OR calc_price IS NULL THEN NULL
                WHEN t.cash_after <= 0 OR calc_price <= 0 THEN 0
                ELSE trunc(t.cash_after * buy_cash_safety_ratio / calc_price)::BIGINT END AS enabled,
           CASE WHEN is_test OR enabled IS NULL THEN 0 ELSE least(required_quantity, enabled) END AS sent,
           t.cash_after - CASE WHEN accepted AND sent > 0 THEN sent * calc_price ELSE 0 END
    FROM tracked t JOIN buys b ON b.request_id = t.request_id AND b.turn = t.turn + 1
)
SELECT request_id, ticker, transaction_order, required_quantity, cash_before, calc_price, enable_quantity,
       requested_quantity, CASE WHEN accepted THEN requested_quantity ELSE 0 END AS filled_quantity,
       CASE WHEN is_test THEN 'test_mode' WHEN enable_quantity IS NULL THEN 'no_capacity'
            WHEN requested_quantity = 0 THEN 'zero_quantity' END AS skipped_reason,
       CASE WHEN skipped_reason IS NULL THEN accepted END AS is_success,
       CASE WHEN skipped_reason IS NULL THEN msg1 END AS response_msg, cash_after
FROM buys JOIN tracked USING (request_id, turn)
