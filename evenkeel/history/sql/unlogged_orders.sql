-- The broker orders that belong to no logged order, each with the run that was under way.
WITH placed AS (
    SELECT account_id, order_no, ticker, side, min(noticed_at) AS placed_at FROM notices GROUP BY ALL
), logged AS (
    SELECT account_id, ticker, if(direction = 1, 'buy', 'sell') AS side, update_dt
    FROM trade_log_migration WHERE requested_quantity > 0 AND direction <> 0
), unknown AS (
    SELECT * FROM placed p ANTI JOIN logged l
    ON (l.account_id, l.ticker, l.side) = (p.account_id, p.ticker, p.side)
       AND update_dt BETWEEN placed_at AND placed_at + INTERVAL 30 MINUTE
)
SELECT u.account_id, order_no, ticker, side, placed_at, filled_quantity, order_state, run_id,
       CASE WHEN run_id IS NULL THEN 'outside_run' WHEN finished_at IS NULL THEN 'unfinished_run'
            ELSE 'missing_rows' END AS finding
FROM unknown u JOIN stream_order_fills USING (account_id, order_no, ticker, side)
LEFT JOIN (SELECT * FROM run_classification WHERE run_id IS NOT NULL) r
ON r.account_id = u.account_id AND started_at <= placed_at
   AND coalesce(finished_at >= placed_at, placed_at < started_at + INTERVAL 30 MINUTE)
QUALIFY row_number() OVER (PARTITION BY u.account_id, order_no, ticker, side ORDER BY started_at DESC, run_id DESC) = 1
