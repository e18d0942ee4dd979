-- The distinct log rows of each kind, per partition.
SELECT reg_date, count(*) FILTER (row_type = 'run_marker') AS marker_rows,
       count(*) FILTER (row_type = 'trade') AS trade_rows, count(*) FILTER (row_type IS NULL) AS legacy_rows,
       count(*) FILTER (row_type NOT IN ('run_marker', 'trade')) AS quarantined_rows
FROM (SELECT DISTINCT * FROM trade_log) GROUP BY reg_date
