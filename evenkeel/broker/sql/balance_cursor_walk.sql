-- Each opening balance's continuation keys, followed one page at a time.
WITH RECURSIVE pages AS (
    SELECT request_id, call_id, ctx_area_nk100 AS sent, body ->> 'ctx_area_nk100' AS told,
           tr_cont IN ('D', 'E') AS is_last, len(entries) AS n
    FROM balance_calls WHERE phase = 'before' AND verdict = 'ok'
    QUALIFY call_id = max(call_id) OVER (PARTITION BY request_id, ctx_area_nk100)
), walk AS (
    SELECT request_id, call_id, told, is_last, n, [sent] AS seen FROM pages WHERE sent = ''
    UNION ALL
    SELECT p.request_id, p.call_id, p.told, p.is_last, w.n + p.n, list_append(w.seen, p.sent)
    FROM walk w JOIN pages p ON p.request_id = w.request_id AND p.sent = w.told
    WHERE NOT w.is_last AND NOT list_contains(w.seen, p.sent)
), ends AS (
    SELECT * FROM walk QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY request_id)
)
SELECT request_id,
       CASE WHEN call_id IS NULL THEN 'no_start' WHEN is_last THEN 'complete'
            WHEN list_contains(seen, told) THEN 'loop' ELSE 'broken' END AS status,
       coalesce(len(seen), 0) AS pages_visited, coalesce(n, 0) AS entries, call_id AS last_call_id
FROM (SELECT DISTINCT request_id FROM balance_pages WHERE phase = 'before')
LEFT JOIN ends USING (request_id)
