-- Each account's drift from its targets at the latest prices.
WITH valued AS (
    SELECT account_id, weight, current_price, quantity * coalesce(current_price, last_price) AS amount,
           sum(amount) OVER (PARTITION BY account_id) AS total,
           CASE WHEN total > 0 THEN abs(amount / total * 100 - weight * 100) END AS gap
    FROM position_upsert LEFT JOIN stream_latest_price USING (ticker)
)
SELECT account_id, count(*) - count(current_price) AS unquoted, sum(amount) AS market_value,
       round(max(gap), 6) AS max_drift, round(sum(gap), 6) AS total_drift
FROM valued GROUP BY account_id
