-- Each usable opening balance as one row per ticker and one for cash.
WITH lots AS (
    SELECT *, decimal_text(hldg_qty) AS quantity, decimal_text(evlu_amt) AS amount,
           coalesce(decimal_text(prpr), 0) AS price
    FROM balance_normalise
    WHERE phase = 'before' AND call_id IN (SELECT call_id FROM chosen_pages WHERE page_no <= last_page)
), usable AS (
    SELECT request_id, prvs_rcdl_excc_amt
    FROM opening_cash JOIN balance_reassembly USING (request_id, phase)
    WHERE status = 'complete' AND request_id NOT IN (
        SELECT request_id FROM lots
        WHERE coalesce(pdno, '') IN ('', 'CASH') OR quantity IS NULL OR amount IS NULL)
)
SELECT request_id, pdno AS ticker, first(prdt_name ORDER BY page_no, entry_no) AS stock_nm,
       sum(quantity) AS current_quantity, first(price ORDER BY page_no, entry_no) AS current_price,
       sum(amount) AS current_value, 'domestic' AS currency_type
FROM lots JOIN usable USING (request_id) GROUP BY request_id, pdno
UNION ALL
SELECT request_id, 'CASH', 'WON_DEPOSIT', 0, 0, prvs_rcdl_excc_amt, 'domestic' FROM usable
