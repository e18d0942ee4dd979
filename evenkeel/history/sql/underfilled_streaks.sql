-- Stretches of at least two consecutive loads in which a ticker was not bought in full.
WITH short AS (
    SELECT account_id, ticker, update_dt, load_no, next_dt,
           sum(required_quantity - filled_quantity)::BIGINT AS shortfall
    FROM trade_log_migration JOIN loads USING (account_id, update_dt)
    WHERE direction = 1 GROUP BY ALL HAVING shortfall > 0
)
SELECT account_id, ticker, min(update_dt) AS first_dt, max(update_dt) AS last_dt, count(*) AS loads,
       arg_max(shortfall, update_dt) AS last_shortfall, bool_or(next_dt IS NULL) AS is_open
FROM (SELECT *, load_no - row_number() OVER (PARTITION BY account_id, ticker ORDER BY load_no) AS island
      FROM short)
GROUP BY account_id, ticker, island HAVING count(*) >= 2
