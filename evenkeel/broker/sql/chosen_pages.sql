-- The last usable call for each page, with the first page of its balance that says it is the last.
SELECT *, min(page_no) FILTER (tr_cont IN ('D', 'E')) OVER (PARTITION BY request_id, phase) AS last_page
FROM (SELECT * FROM balance_calls
      WHERE verdict = 'ok' AND page_no >= 1 AND phase IN ('before', 'after')
      QUALIFY call_id = max(call_id) OVER (PARTITION BY request_id, phase, page_no))
