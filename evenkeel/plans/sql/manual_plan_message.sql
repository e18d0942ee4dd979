-- The chat message for each retirement plan.
WITH sections AS (
    SELECT request_id, side, count(*) AS n,
           format(E'\n\n{0}\n{1}\n{0}', repeat('━', 14), if(side = 'sell', '🔴 SELL', '🟢 BUY'))
           || string_agg(format(E'\n\n[{}] {}\n{:+d}주\n{:.1f}% → {:.1f}% ({:+.1f}%)', ticker, display_name,
                                signed_quantity, current_pct + 0.0, target_pct + 0.0, delta_pct + 0.0),
                         '' ORDER BY action_no) AS text
    FROM manual_action_list GROUP BY request_id, side
)
SELECT request_id, coalesce(max(n) FILTER (side = 'buy'), 0) AS buys,
       coalesce(max(n) FILTER (side = 'sell'), 0) AS sells,
       format(E'📌 {} 리밸런싱 플랜: {}\n\n', account_type, kst_date(requested_at))
       || CASE WHEN buys + sells = 0 THEN '변동 없음 (현재 비중 = 목표)'
               ELSE format(E'총 {}건\n🟢 매수 {}건 · 🔴 매도 {}건', buys + sells, buys, sells)
                    || string_agg(text, '' ORDER BY side DESC) END AS message
FROM ready_requests LEFT JOIN sections USING (request_id)
WHERE is_irp GROUP BY request_id, account_type, requested_at
