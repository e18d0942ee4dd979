-- The first rule that each sheet breaks.
WITH totals AS (
    SELECT sheet_id, count(*) AS lines, count(weight) AS weights, sum(weight) AS total,
           min(weight) AS least_weight, bool_or(ticker = '') AS has_blank
    FROM allocation_load GROUP BY sheet_id
), repeated AS (
    SELECT sheet_id, string_agg(ticker, ',' ORDER BY ticker) AS tickers
    FROM (SELECT sheet_id, ticker FROM allocation_load WHERE ticker <> '' GROUP BY ALL HAVING count(*) > 1)
    GROUP BY sheet_id
)
SELECT sheet_id, account_id,
       CASE WHEN NOT coalesce(list_has_all(cells[1], ['ticker', 'weight']), false) THEN 'missing_column'
            WHEN lines IS NULL THEN 'empty'
            WHEN weights < lines THEN 'bad_weight'
            WHEN has_blank THEN 'blank_ticker'
            WHEN tickers IS NOT NULL THEN 'duplicate_ticker'
            WHEN least_weight < 0 THEN 'negative_weight'
            WHEN total > 1 + 1e-9 THEN 'overweight'
            ELSE 'ok' END AS verdict,
       coalesce(lines, 0) AS line_count, round(coalesce(total, 0), 8) AS weight_sum,
       coalesce(tickers, '') AS duplicates
FROM allocation_sheets LEFT JOIN totals USING (sheet_id) LEFT JOIN repeated USING (sheet_id)
