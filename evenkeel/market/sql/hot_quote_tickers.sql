-- The tickers behind at least one percent of a month's price calls.
SELECT date_trunc('month', kst_date(quoted_at))::DATE AS month_start, ticker,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_rows, count(*) AS quote_rows
FROM quotes GROUP BY month_start, ticker
QUALIFY quote_rows * 100 >= month_rows
