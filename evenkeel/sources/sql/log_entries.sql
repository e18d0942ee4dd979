-- The trade log, repeats included, with times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(update_dt)) AS update_dt) FROM trade_log
