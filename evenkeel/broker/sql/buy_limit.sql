-- Each request's buy limit before any order and after the sells.
SELECT request_id, call_kind,
       CASE WHEN is_irp THEN 'max_buy_amt' ELSE 'nrcvb_buy_amt' END AS source_field,
       CASE WHEN is_irp THEN integer_text(max_buy_amt) ELSE integer_text(nrcvb_buy_amt) END AS limit_amount,
       CASE WHEN call_id IS NULL THEN 'no_answer' WHEN limit_amount IS NULL THEN 'bad_field'
            ELSE 'ok' END AS status
FROM (SELECT *, unnest(['opening', 'funded']) AS call_kind FROM run_requests)
LEFT JOIN account_register USING (account_id)
LEFT JOIN limit_answers USING (request_id, call_kind)
