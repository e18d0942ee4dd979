-- Each ticker's positive price at every instant at which it has one.
SELECT ticker, quote_id, quoted_at, decimal_text(stck_prpr) AS current_price
FROM quotes
WHERE rt_cd = '0' AND current_price > 0
QUALIFY row_number() OVER (PARTITION BY ticker, quoted_at ORDER BY quote_id DESC) = 1
