-- Lifetime window of every lifetime run.
SELECT run_id, CAST(as_of - INTERVAL 13 MONTH AS DATE) AS start_date, as_of AS end_date,
       CAST(as_of - CAST(as_of - INTERVAL 13 MONTH AS DATE) + 1 AS INTEGER) AS days
FROM load_runs WHERE mode = 'lifetime'
