-- The distinct log rows that break each rule, counted per partition.
WITH broken AS (
    SELECT reg_date, account_id, unnest([
        CASE WHEN times > 1 THEN 'repeated' END,
        CASE WHEN row_type NOT IN ('trade', 'run_marker') THEN 'unknown_type' END,
        CASE WHEN reg_date <> kst_date(update_dt) THEN 'wrong_partition' END,
        CASE WHEN filled_quantity > requested_quantity THEN 'filled_over_requested' END,
        CASE WHEN requested_quantity > required_quantity OR requested_quantity > enable_quantity
             THEN 'requested_over_allowed' END,
        CASE WHEN transaction_quantity <> filled_quantity THEN 'alias_differs' END,
        CASE WHEN requested_quantity < 0 OR filled_quantity < 0 THEN 'negative_quantity' END,
        CASE WHEN filled_quantity > 0 AND NOT coalesce(is_success, false) THEN 'filled_without_success' END
    ]) AS rule_name
    FROM (SELECT *, count(*) AS times FROM log_entries GROUP BY ALL)
)
SELECT reg_date, rule_name, count(*) AS bad_rows, count(DISTINCT account_id) AS accounts
FROM broken WHERE rule_name IS NOT NULL GROUP BY ALL
