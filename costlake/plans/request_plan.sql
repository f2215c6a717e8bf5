-- Every run's planned requests: one per distinct scope and day, or one per scope for a
-- range or lifetime period; runs with invalid settings give one row with valid false.
WITH runs AS (
  SELECT *, list_distinct(list_filter(list_transform(string_split(scopes, ','),
                                                     lambda x: trim(x, E' \t')), lambda x: x <> '')) AS scope_list
  FROM load_runs
), flagged AS (
  SELECT *, coalesce(CASE mode
      WHEN 'yesterday' THEN as_of IS NOT NULL
      WHEN 'date' THEN target_date IS NOT NULL
      WHEN 'days' THEN as_of IS NOT NULL AND days >= 1
      WHEN 'range' THEN start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
      WHEN 'lifetime' THEN as_of IS NOT NULL
      ELSE false END, false) AND len(scope_list) > 0 AS valid
  FROM runs
), periods AS (
  SELECT run_id, CAST(d AS DATE) AS start_date, CAST(d AS DATE) AS end_date
  FROM flagged, unnest(CASE mode
      WHEN 'yesterday' THEN [CAST(as_of - INTERVAL 1 DAY AS DATE)]
      WHEN 'date' THEN [target_date]
      ELSE list_transform(range(days), lambda k: CAST(as_of - INTERVAL (days - k) DAY AS DATE)) END) AS t(d)
  WHERE valid AND mode IN ('yesterday', 'date', 'days')
  UNION ALL
  SELECT run_id,
         CASE mode WHEN 'range' THEN start_date ELSE CAST(as_of - INTERVAL 13 MONTH AS DATE) END,
         CASE mode WHEN 'range' THEN end_date ELSE as_of END
  FROM flagged WHERE valid AND mode IN ('range', 'lifetime')
)
SELECT f.run_id, s.scope, p.start_date, p.end_date, true AS valid
FROM flagged f, unnest(f.scope_list) AS s(scope), periods p
WHERE f.valid AND p.run_id = f.run_id
UNION ALL
SELECT run_id, NULL, NULL, NULL, false FROM flagged WHERE NOT valid
