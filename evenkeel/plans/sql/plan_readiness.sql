-- Whether each request can be planned, or the first guard that stops it.
WITH totals AS (
    SELECT request_id, sum(current_value) AS total_value FROM total_balance GROUP BY request_id
), unpriced AS (
    SELECT request_id, string_agg(ticker, ',' ORDER BY ticker) AS tickers
    FROM price_lookup WHERE current_price IS NULL OR current_price <= 0 GROUP BY request_id
)
SELECT request_id, account_id, sheet_id, total_value,
       CASE WHEN account_class IS NULL OR problem IS NOT NULL THEN 'bad_account'
            WHEN NOT is_valid THEN 'bad_policy'
            WHEN sheet_id IS NULL THEN 'no_sheet'
            WHEN verdict <> 'ok' THEN 'bad_sheet'
            WHEN total_value IS NULL THEN 'bad_balance'
            WHEN total_value <= buffer_cash THEN 'below_buffer'
            WHEN tickers IS NOT NULL THEN 'bad_price'
            ELSE 'ready' END AS status,
       CASE status WHEN 'bad_sheet' THEN verdict WHEN 'bad_price' THEN tickers END AS detail
FROM run_requests
LEFT JOIN account_register USING (account_id) LEFT JOIN policy_resolve USING (account_id)
LEFT JOIN request_sheets USING (request_id) LEFT JOIN allocation_validate USING (sheet_id, account_id)
LEFT JOIN totals USING (request_id) LEFT JOIN unpriced USING (request_id)
