-- The cash that each account receives and pays on each settlement day.
WITH dated AS (
    SELECT *, (SELECT calendar_date FROM listed_days WHERE sttl_day_yn = 'Y' AND calendar_date > trade_date
               ORDER BY calendar_date LIMIT 1 OFFSET 1) AS settle_date
    FROM trade_log_migration WHERE filled_quantity > 0 AND direction <> 0
)
SELECT account_id, settle_date, count(*) AS trades, sum(if(direction = -1, traded_value, 0)) AS cash_in,
       sum(if(direction = 1, traded_value, 0)) AS cash_out, cash_in - cash_out AS net_cash,
       sum(net_cash) OVER (PARTITION BY account_id ORDER BY settle_date) AS running_net
FROM dated WHERE settle_date IS NOT NULL GROUP BY account_id, settle_date
