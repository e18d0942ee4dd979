-- The distinct log rows of a known type.
SELECT DISTINCT *, coalesce(row_type = 'trade' OR run_status = 'completed', false) AS is_finish
FROM log_entries WHERE row_type IS NULL OR row_type IN ('run_marker', 'trade')
