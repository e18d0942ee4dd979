-- What fills cost against the last quote of the 24 hours before them.
WITH priced AS (
    SELECT n.*, CASE WHEN quoted_at >= noticed_at - INTERVAL 24 HOUR THEN current_price END AS quoted
    FROM notices n ASOF LEFT JOIN usable_quotes q ON q.ticker = n.ticker AND n.noticed_at >= q.quoted_at
    WHERE notice_kind = 'filled' AND side IN ('buy', 'sell') AND fill_quantity > 0 AND fill_price > 0
)
SELECT ticker, side, count(*) AS fills, count(quoted) AS priced_fills,
       coalesce(sum(fill_quantity * quoted), 0) AS quoted_value,
       coalesce(sum(fill_quantity * (fill_price - quoted) * if(side = 'sell', -1, 1)), 0) AS slippage_cost,
       CASE WHEN priced_fills > 0 THEN slippage_cost / quoted_value * 10000 END AS slippage_bps
FROM priced GROUP BY ticker, side
