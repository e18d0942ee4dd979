-- The whole opening balances, summed up.
SELECT request_id, last_page AS page_count, count(*) - 1 AS holdings,
       sum(if(ticker = 'CASH', 0, current_value)) AS stock_value,
       sum(current_value) FILTER (ticker = 'CASH') AS cash, stock_value + cash AS total_value
FROM total_balance JOIN balance_reassembly USING (request_id)
WHERE phase = 'before' GROUP BY request_id, last_page
