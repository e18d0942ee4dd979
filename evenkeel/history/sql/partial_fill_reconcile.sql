-- Each logged order against the broker's fill notices.
WITH logged AS (
    SELECT account_id, update_dt, ticker, if(direction = 1, 'buy', 'sell') AS side,
           sum(filled_quantity)::BIGINT AS logged_quantity
    FROM trade_log_migration WHERE requested_quantity > 0 AND direction <> 0 GROUP BY ALL
), placed AS (
    SELECT account_id, order_no, ticker, side, min(noticed_at) AS placed_at,
           sum(fill_quantity) FILTER (notice_kind = 'filled') AS confirmed
    FROM notices GROUP BY ALL
), matched AS (
    SELECT account_id, order_no, ticker, side, confirmed, min(update_dt) AS update_dt
    FROM placed JOIN logged USING (account_id, ticker, side)
    WHERE update_dt BETWEEN placed_at AND placed_at + INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT account_id, update_dt, ticker, side, logged_quantity, count(order_no) AS broker_orders,
       coalesce(sum(confirmed), 0)::BIGINT AS confirmed_quantity,
       CASE WHEN broker_orders = 0 THEN 'no_notice' WHEN confirmed_quantity = logged_quantity THEN 'agreed'
            WHEN confirmed_quantity < logged_quantity THEN 'short' ELSE 'over' END AS status
FROM logged LEFT JOIN matched USING (account_id, update_dt, ticker, side)
GROUP BY account_id, update_dt, ticker, side, logged_quantity
