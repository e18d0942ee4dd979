-- The price that each allocated ticker had at the moment of each request.
WITH wanted AS (
    SELECT DISTINCT request_id, requested_at, sheet_id, ticker
    FROM request_sheets JOIN allocation_load USING (sheet_id) WHERE ticker <> ''
), answered AS (
    SELECT * FROM quotes WHERE rt_cd = '0'
    QUALIFY row_number() OVER (PARTITION BY ticker, quoted_at ORDER BY quote_id DESC) = 1
)
SELECT request_id, w.ticker, sheet_id, quote_id, quoted_at, decimal_text(stck_prpr) AS current_price
FROM wanted w ASOF LEFT JOIN answered a ON a.ticker = w.ticker AND w.requested_at >= a.quoted_at
