-- Each ticker's share before and after the run.
SELECT request_id, ticker, coalesce(stock_nm, ticker) AS display_name, after_value,
       weight * 100 AS target_pct,
       CASE WHEN before_total <= 0 THEN 0 ELSE current_value / before_total * 100 END AS before_pct,
       CASE WHEN after_total <= 0 THEN 0 ELSE after_value / after_total * 100 END AS after_pct,
       before_pct - target_pct AS before_gap, after_pct - target_pct AS after_gap
FROM moved_values JOIN rebalance_totals USING (request_id) WHERE ticker <> 'CASH'
