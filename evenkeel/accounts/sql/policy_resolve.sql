-- Each account's execution policy, and the bounds that it breaks.
WITH filled AS (
    SELECT account_id, coalesce(buffer_cash, 10000) AS buffer_cash,
           coalesce(sell_to_buy_wait_seconds, 3) AS wait,
           coalesce(buy_cash_safety_ratio, 0.99::DOUBLE) AS ratio
    FROM broker_accounts
)
SELECT account_id, buffer_cash, wait AS sell_to_buy_wait_seconds,
       CASE WHEN isfinite(ratio) THEN ratio END AS buy_cash_safety_ratio,
       concat_ws(',', CASE WHEN buffer_cash < 0 THEN 'buffer' END, CASE WHEN wait < 0 THEN 'wait' END,
                 CASE WHEN isnan(ratio) OR ratio <= 0 OR ratio > 1 THEN 'ratio' END) AS violations,
       violations = '' AS is_valid
FROM filled
