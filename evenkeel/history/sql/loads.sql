-- Each account's loads of clean trades, in order.
SELECT *, row_number() OVER account AS load_no, lag(update_dt) OVER account AS previous_dt,
       lead(update_dt) OVER account AS next_dt
FROM (SELECT DISTINCT account_id, update_dt, trade_date FROM trade_log_migration)
WINDOW account AS (PARTITION BY account_id ORDER BY update_dt)
