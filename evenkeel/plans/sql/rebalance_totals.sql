-- Each account's assets before and after its run.
SELECT request_id, account_id,
       coalesce(sum(current_value) FILTER (is_stock), 0) AS stocks_before,
       any_value(opening.prvs_rcdl_excc_amt) AS cash_before, stocks_before + cash_before AS before_total,
       coalesce(sum(after_value) FILTER (is_stock), 0) AS stocks_after,
       any_value(closing.prvs_rcdl_excc_amt) AS cash_after, stocks_after + cash_after AS after_total,
       count(*) FILTER (is_stock AND filled_quantity > 0 AND required_transaction = 'buy') AS buys_filled,
       count(*) FILTER (is_stock AND filled_quantity > 0 AND required_transaction = 'sell') AS sells_filled
FROM (SELECT *, ticker <> 'CASH' AS is_stock FROM moved_values)
JOIN opening_cash opening USING (request_id)
LEFT JOIN (SELECT * FROM cash_breakdown WHERE phase = 'after') closing USING (request_id)
GROUP BY request_id, account_id
