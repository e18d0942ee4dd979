-- Foreign holdings and cash in won.
SELECT request_id, exchange_code, line_no, ticker, stock_nm, current_quantity, current_price,
       current_value, currency_type
FROM oversea_lines
