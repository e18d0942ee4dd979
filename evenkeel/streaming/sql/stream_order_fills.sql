-- Each broker order's filled quantity, average price and state.
SELECT account_id, order_no, ticker, side, max(order_quantity) AS order_quantity,
       coalesce(sum(filled), 0)::BIGINT AS filled_quantity,
       sum(filled::DOUBLE * fill_price) FILTER (fill_price > 0)
           / sum(filled) FILTER (fill_price > 0) AS average_price,
       max(noticed_at) AS last_notice_at,
       CASE WHEN sum(filled) >= max(order_quantity) THEN 'filled' WHEN count(filled) > 0 THEN 'partial'
            WHEN bool_or(notice_kind = 'refused') THEN 'refused' ELSE 'open' END AS order_state
FROM (SELECT *, if(notice_kind = 'filled' AND fill_quantity > 0, fill_quantity, NULL) AS filled FROM notices)
GROUP BY account_id, order_no, ticker, side
