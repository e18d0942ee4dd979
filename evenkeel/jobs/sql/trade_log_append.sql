-- The rows that the runs append to the log.
WITH entries AS (
    SELECT request_id, 0 AS entry_no, 'run_marker' AS row_type, 'started' AS run_status
    FROM rebalance_run WHERE rows_logged > 0
    UNION ALL BY NAME
    SELECT request_id, plan_order + 1 AS entry_no, 'trade' AS row_type, ticker, required_transaction,
           requested_quantity, filled_quantity, transaction_quantity, is_success
    FROM rebalance_run JOIN rebalance_result USING (request_id) WHERE outcome = 'completed'
    UNION ALL BY NAME
    SELECT request_id, (rows_logged - 1)::INT AS entry_no, 'run_marker' AS row_type, 'completed' AS run_status
    FROM rebalance_run WHERE outcome = 'completed'
)
SELECT request_id, entry_no, account_id,
       md5(concat_ws('/', 'run', account_id, request_id, epoch_us(requested_at))) AS run_id,
       row_type, run_status, requested_at AS update_dt, kst_date(requested_at) AS reg_date, ticker,
       required_transaction, requested_quantity, filled_quantity, transaction_quantity, is_success
FROM entries JOIN requests USING (request_id)
