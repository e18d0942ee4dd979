-- Saved sheets, with times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(saved_at)) AS saved_at) FROM allocation_sheets
