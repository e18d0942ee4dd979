-- Every line of every sheet, with columns found by header name.
WITH numbered AS (
    SELECT sheet_id, account_id, cells[1] AS header,
           unnest(cells[2:]) AS line, generate_subscripts(cells[2:], 1)::INT AS line_no
    FROM allocation_sheets
), picked AS (
    SELECT *, [CASE WHEN list_contains(header, name) THEN coalesce(line[list_position(header, name)], '') END
               FOR name IN ['ticker', 'weight', 'stock_nm', 'category_1', 'category_2']] AS cell
    FROM numbered
)
SELECT sheet_id, line_no, account_id, cell[1] AS ticker, cell[2] AS weight_text,
       decimal_text(cell[2]) AS weight, cell[3] AS stock_nm, cell[4] AS category_1, cell[5] AS category_2
FROM picked
