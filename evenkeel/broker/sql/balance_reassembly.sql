-- Which balances are complete, and what they list.
WITH pages AS (
    SELECT request_id, phase, last_page, count(*) AS present
    FROM chosen_pages WHERE page_no <= last_page GROUP BY ALL
), listed AS (
    SELECT request_id, phase, count(*) AS n,
           string_agg(coalesce(pdno, ''), ',' ORDER BY page_no, entry_no) AS joined
    FROM balance_normalise
    WHERE call_id IN (SELECT call_id FROM chosen_pages WHERE page_no <= last_page) GROUP BY ALL
)
SELECT request_id, phase,
       CASE WHEN last_page IS NULL THEN 'no_end' WHEN present < last_page THEN 'gap'
            ELSE 'complete' END AS status,
       last_page,
       CASE WHEN status = 'complete' THEN coalesce(n, 0) END AS entries,
       CASE WHEN status = 'complete' THEN coalesce(joined, '') END AS tickers
FROM (SELECT DISTINCT request_id, phase FROM balance_pages WHERE phase IN ('before', 'after'))
LEFT JOIN pages USING (request_id, phase) LEFT JOIN listed USING (request_id, phase)
