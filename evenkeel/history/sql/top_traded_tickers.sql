-- The ten most traded tickers of each day.
WITH totals AS (
    SELECT trade_date, ticker, sum(traded_value) AS gross_value,
           sum(direction * filled_quantity)::BIGINT AS net_quantity, count(DISTINCT account_id) AS accounts,
           sum(sum(traded_value)) OVER (PARTITION BY trade_date) AS day_value
    FROM trade_log_migration WHERE filled_quantity > 0 AND direction <> 0 GROUP BY trade_date, ticker
)
SELECT trade_date, ticker,
       (row_number() OVER (PARTITION BY trade_date ORDER BY gross_value DESC, ticker))::INT AS day_rank,
       gross_value, net_quantity, accounts,
       CASE WHEN day_value > 0 THEN gross_value / day_value END AS day_share
FROM totals QUALIFY day_rank <= 10
