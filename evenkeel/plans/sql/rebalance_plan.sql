-- What each ready request must buy and sell.
WITH lines AS (
    SELECT request_id, ticker, account_id, sheet.stock_nm, category_1, category_2, weight,
           quoted.current_price, coalesce(held.current_quantity, 0) AS current_quantity,
           coalesce(held.current_value, 0) AS current_value,
           weight * trunc(total_value - buffer_cash) AS target_value,
           target_value - coalesce(held.current_value, 0) AS required_value,
           trunc(abs(required_value / quoted.current_price))::BIGINT AS required_quantity,
           CASE WHEN required_value > 0 THEN 'buy'
                WHEN required_value < 0 THEN 'sell' END AS required_transaction,
           coalesce(held.current_value, 0) / total_value * 100 AS current_pct, false AS is_liquidation
    FROM ready_requests JOIN allocation_load sheet USING (sheet_id, account_id)
    JOIN price_lookup quoted USING (request_id, ticker)
    LEFT JOIN total_balance held USING (request_id, ticker)
    UNION ALL
    SELECT request_id, ticker, account_id, stock_nm, NULL, NULL, 0, current_price, current_quantity,
           current_value, 0, 0 - current_value, trunc(current_quantity)::BIGINT, 'sell',
           current_value / total_value * 100, true
    FROM ready_requests JOIN total_balance USING (request_id)
    ANTI JOIN allocation_load USING (sheet_id, ticker)
    WHERE ticker <> 'CASH'
)
SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY required_value, ticker) - 1)::INT AS plan_order
FROM lines
