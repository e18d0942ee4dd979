-- Price calls, copies included, with times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(quoted_at)) AS quoted_at) FROM price_quotes
