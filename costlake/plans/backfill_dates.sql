-- Target days of yesterday and days runs, ascending.
SELECT run_id, CAST(k AS INTEGER) AS ordinal,
       CAST(as_of - INTERVAL (n - k + 1) DAY AS DATE) AS target_date
FROM (SELECT run_id, as_of, CASE WHEN mode = 'yesterday' THEN 1 ELSE days END AS n FROM load_runs
      WHERE as_of IS NOT NULL AND (mode = 'yesterday' OR (mode = 'days' AND days >= 1))) r,
     range(1, n + 1) t(k)
