-- Stretches of unfinished runs, each with the run that follows it.
WITH numbered AS (
    SELECT *, count(finished_at) OVER (PARTITION BY account_id ORDER BY started_at, run_id) AS successes
    FROM started_runs
), chains AS (
    SELECT account_id, successes, first(run_id ORDER BY started_at, run_id) AS first_run_id,
           min(started_at) AS first_started_at, count(*) AS attempts
    FROM numbered WHERE run_state <> 'finished' GROUP BY ALL
)
SELECT c.account_id, first_run_id, first_started_at, attempts, run_id AS recovered_by,
       finished_at AS recovered_at, date_sub('minute', first_started_at, finished_at) AS minutes_to_recover
FROM chains c LEFT JOIN numbered n
    ON n.account_id = c.account_id AND n.successes = c.successes + 1 AND n.run_state = 'finished'
