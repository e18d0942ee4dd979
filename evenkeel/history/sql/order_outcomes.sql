-- Orders per month, side, outcome and reason.
WITH sorted AS (
    SELECT *, date_trunc('month', trade_date)::DATE AS month_start, if(direction = 1, 'buy', 'sell') AS side,
           CASE WHEN is_success THEN 'filled' WHEN NOT is_success THEN 'refused'
                WHEN skipped_reason IS NOT NULL THEN 'skipped' ELSE 'unanswered' END AS outcome,
           CASE outcome WHEN 'refused' THEN response_msg WHEN 'skipped' THEN skipped_reason END AS told
    FROM trade_log_migration WHERE direction <> 0
)
SELECT month_start, side, outcome,
       translate(trim(coalesce(told, ''), ' '),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS reason,
       count(*) AS order_count, count(DISTINCT account_id) AS accounts,
       sum(required_quantity - filled_quantity)::BIGINT AS missed_quantity,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, side) AS side_share
FROM sorted GROUP BY month_start, side, outcome, reason
