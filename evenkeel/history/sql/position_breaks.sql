-- Holdings that differ from what the load before should have left.
WITH expected AS (
    SELECT account_id, next_dt AS later, ticker, update_dt AS earlier, sum(after_quantity) AS left_over
    FROM trade_log_migration JOIN loads USING (account_id, update_dt)
    WHERE next_dt IS NOT NULL GROUP BY ALL
), found AS (
    SELECT account_id, update_dt AS later, ticker, previous_dt AS earlier, sum(current_quantity) AS held
    FROM trade_log_migration JOIN loads USING (account_id, update_dt)
    WHERE previous_dt IS NOT NULL GROUP BY ALL
)
SELECT account_id, later AS update_dt, ticker, earlier AS previous_dt,
       coalesce(left_over, 0) AS expected_quantity, coalesce(held, 0) AS found_quantity,
       found_quantity - expected_quantity AS difference,
       CASE WHEN expected_quantity = 0 THEN 'appeared' WHEN found_quantity = 0 THEN 'vanished'
            ELSE 'changed' END AS break_kind
FROM expected FULL JOIN found USING (account_id, later, ticker, earlier)
WHERE expected_quantity <> found_quantity
