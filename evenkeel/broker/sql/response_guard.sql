-- The verdict on every balance call.
SELECT call_id, request_id, tr_id, http_status, verdict, rt_cd, msg1 FROM balance_calls
