-- The lines of each account's newest sound sheet.
WITH newest AS (
    SELECT sheet_id, saved_at FROM sheets JOIN allocation_validate USING (sheet_id, account_id)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY saved_at DESC, sheet_id DESC) = 1
)
SELECT account_id, ticker, weight, stock_nm, category_1, category_2, sheet_id, saved_at
FROM newest JOIN allocation_load USING (sheet_id)
