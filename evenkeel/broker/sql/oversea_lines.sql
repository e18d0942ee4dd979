-- The holdings and then the cash entries of each sound foreign inquiry.
WITH pages AS (
    SELECT * FROM oversea_pages WHERE rt_cd = '0' AND page_no >= 1
    QUALIFY row_number() OVER (
        PARTITION BY request_id, exchange_code, call_kind, page_no ORDER BY call_id DESC) = 1
), holding_pages AS (
    SELECT *, min(page_no) FILTER (tr_cont IN ('D', 'E'))
                  OVER (PARTITION BY request_id, exchange_code) AS last_page
    FROM pages WHERE call_kind = 'holdings' QUALIFY page_no <= last_page
), whole AS (
    SELECT request_id, exchange_code, output2, decimal_text(output2[1].frst_bltn_exrt) AS rate,
           output2[1].crcy_cd AS rate_currency
    FROM pages
    JOIN (SELECT request_id, exchange_code FROM holding_pages GROUP BY ALL HAVING count(*) = max(last_page))
        USING (request_id, exchange_code)
    WHERE call_kind = 'cash' AND page_no = 1 AND rate IS NOT NULL
), lines AS (
    SELECT request_id, exchange_code, rate_currency, false AS is_cash, page_no, place,
           entry.ovrs_pdno AS ticker, entry.ovrs_item_name AS stock_nm,
           integer_text(entry.ovrs_cblc_qty) AS current_quantity,
           decimal_text(entry.now_pric2) * rate AS current_price,
           current_price * current_quantity AS current_value
    FROM (SELECT *, unnest(output1) AS entry, generate_subscripts(output1, 1) AS place FROM holding_pages)
    JOIN whole USING (request_id, exchange_code)
    UNION ALL
    SELECT request_id, exchange_code, rate_currency, true, 1, place, 'CASH', 'WON_DEPOSIT', 0, 0,
           decimal_text(entry.frcr_evlu_amt2)
    FROM (SELECT *, unnest(output2) AS entry, generate_subscripts(output2, 1) AS place FROM whole)
)
SELECT *, (row_number() OVER (inquiry ORDER BY is_cash, page_no, place))::INT AS line_no,
       'oversea' AS currency_type
FROM lines
WINDOW inquiry AS (PARTITION BY request_id, exchange_code)
QUALIFY bool_and(current_value IS NOT NULL) OVER inquiry
