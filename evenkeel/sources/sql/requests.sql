-- Run requests, with times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at) FROM run_requests
