-- One combined portfolio per owner.
WITH newest AS (
    SELECT request_id, account_id, user_id FROM requests JOIN broker_accounts USING (account_id)
    WHERE user_id IS NOT NULL AND request_id IN (SELECT request_id FROM total_balance)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY requested_at DESC, request_id DESC) = 1
), summed AS (
    SELECT user_id, currency_type, coalesce(ticker, '') AS ticker, count(DISTINCT account_id) AS accounts,
           sum(current_quantity) AS quantity, sum(current_value) AS value_won
    FROM (SELECT * FROM total_balance UNION ALL BY NAME SELECT * FROM oversea_lines WHERE NOT is_cash)
    JOIN newest USING (request_id) GROUP BY ALL
)
SELECT *, CASE WHEN sum(value_won) OVER person > 0
               THEN value_won / sum(value_won) OVER person * 100 END AS share_pct
FROM summed WINDOW person AS (PARTITION BY user_id)
