-- Fill notices without their copies, with times as UTC wall-clock values.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(noticed_at)) AS noticed_at) FROM fill_notices
