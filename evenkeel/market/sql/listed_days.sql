-- The calendar's readable dates.
SELECT try_strptime(bass_dt, '%Y%m%d')::DATE AS calendar_date, opnd_yn, sttl_day_yn
FROM market_calendar
WHERE regexp_full_match(bass_dt, '[0-9]{8}') AND calendar_date IS NOT NULL
