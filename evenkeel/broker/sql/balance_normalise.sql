-- The holding entries of all usable balance calls, as text.
SELECT call_id, entry_no, request_id, phase, page_no, entry ->> 'pdno' AS pdno,
       entry ->> 'prdt_name' AS prdt_name, entry ->> 'hldg_qty' AS hldg_qty,
       entry ->> 'prpr' AS prpr, entry ->> 'evlu_amt' AS evlu_amt
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no
      FROM balance_calls WHERE verdict = 'ok')
