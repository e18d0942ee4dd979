-- The foreign holdings of each account's latest answered request, by exchange.
WITH newest AS (
    SELECT * FROM oversea_lines JOIN requests USING (request_id)
    QUALIFY rank() OVER (PARTITION BY account_id ORDER BY requested_at DESC, request_id DESC) = 1
), markets AS (
    SELECT * FROM exchange_markets
    QUALIFY row_number() OVER (PARTITION BY balance_code ORDER BY market_name) = 1
)
SELECT exchange_code, market_name, quote_code, order_code, currency_code,
       count(DISTINCT account_id) AS accounts, count(*) AS holdings, sum(current_value) AS value_won,
       count(*) FILTER (rate_currency <> currency_code) AS misrated_holdings
FROM newest LEFT JOIN markets ON balance_code = exchange_code
WHERE NOT is_cash GROUP BY ALL
