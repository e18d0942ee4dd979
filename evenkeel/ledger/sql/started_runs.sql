-- The runs that have an id and a start.
SELECT * FROM run_classification WHERE run_id IS NOT NULL AND started_at IS NOT NULL
