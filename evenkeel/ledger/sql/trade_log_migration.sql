-- The clean trades: old and new trade rows in one shape.
WITH filled AS (
    SELECT * REPLACE (
        if(isfinite(weight), weight, 0) AS weight,
        if(isfinite(current_price), current_price, 0) AS current_price,
        if(isfinite(current_quantity), current_quantity, 0) AS current_quantity,
        if(isfinite(current_value), current_value, 0) AS current_value,
        if(isfinite(current_pct), current_pct, 0) AS current_pct,
        coalesce(required_quantity, 0) AS required_quantity,
        coalesce(requested_quantity, transaction_quantity, 0) AS requested_quantity,
        coalesce(filled_quantity, transaction_quantity, 0) AS filled_quantity)
    FROM known_entries WHERE row_type IS DISTINCT FROM 'run_marker' AND ticker IS NOT NULL
)
SELECT account_id, update_dt, kst_date(update_dt) AS trade_date, run_id, row_type IS NULL AS is_legacy,
       ticker, category_1, weight, current_price, current_quantity, current_value, current_pct,
       CASE required_transaction WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END AS direction,
       required_quantity, requested_quantity, filled_quantity,
       current_quantity + direction * filled_quantity AS after_quantity,
       filled_quantity * current_price AS traded_value, skipped_reason, is_success, response_msg
FROM filled
