-- The chat message that reports each run.
WITH blocks AS (
    SELECT request_id, string_agg(
        format(E'\n• *{}* ({})\n  목표 {:.1f}%\n  전 {:.1f}% ({}{:.1f}) → 후 {:.1f}% ({}{:.1f})',
               display_name, ticker, target_pct + 0.0,
               before_pct + 0.0, if(before_gap < 0, '−', '+'), abs(before_gap),
               after_pct + 0.0, if(after_gap < 0, '−', '+'), abs(after_gap)), '' ORDER BY ticker) AS text
    FROM rebalance_summary GROUP BY request_id
)
SELECT request_id, format('[{}] 리밸런싱 완료', account_type) AS title,
       format(E'*{}* · {} KST\n전 총자산: *{:,}원* (현금 {:,})\n후 총자산: *{:,}원* (현금 {:,})\n{}',
              title, strftime(requested_at + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M'),
              format('{:.0f}', before_total)::BIGINT, cash_before,
              format('{:.0f}', after_total)::BIGINT, cash_after, coalesce(text, '')) AS message
FROM rebalance_totals JOIN ready_requests USING (request_id) LEFT JOIN blocks USING (request_id)
WHERE after_total IS NOT NULL
