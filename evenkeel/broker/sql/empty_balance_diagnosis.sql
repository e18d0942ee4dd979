-- What each diagnostic balance call returned.
SELECT call_id, request_id, acnt_prdt_cd, acca_dvsn_cd, inqr_dvsn, true AS answered,
       coalesce(rt_cd, '?') AS rt_cd, coalesce(body ->> 'msg_cd', '?') AS msg_cd, len(entries) AS holdings,
       coalesce(integer_text(summary ->> 'dnca_tot_amt'), 0) AS dnca_tot_amt,
       coalesce(integer_text(summary ->> 'prvs_rcdl_excc_amt'), 0) AS prvs_rcdl_excc_amt,
       coalesce(integer_text(summary ->> 'scts_evlu_amt'), 0) AS scts_evlu_amt,
       coalesce(integer_text(summary ->> 'tot_evlu_amt'), 0) AS tot_evlu_amt,
       call_id IN (SELECT call_id FROM payload_value_hunt) AS hit
FROM balance_calls WHERE phase = 'probe' AND body IS NOT NULL
UNION ALL BY NAME
SELECT call_id, request_id, acnt_prdt_cd, acca_dvsn_cd, inqr_dvsn, false AS answered
FROM balance_calls WHERE phase = 'probe' AND body IS NULL
