-- Display name of every scope string: registered, typed into runs, or requested.
WITH strings AS (
  SELECT scope_id AS scope FROM billing_scopes
  UNION
  SELECT trim(x, ' 	') FROM (SELECT unnest(string_split(scopes, ',')) AS x FROM load_runs)
  WHERE trim(x, ' 	') <> ''
  UNION
  SELECT scope FROM response_pages
)
SELECT scope, CASE
    WHEN coalesce(list_position(string_split(scope, '/'), 'subscriptions'), 0)
         BETWEEN 1 AND len(string_split(scope, '/')) - 1
      THEN 'subscription-' || left(string_split(scope, '/')[list_position(string_split(scope, '/'), 'subscriptions') + 1], 8)
    WHEN coalesce(list_position(string_split(scope, '/'), 'managementGroups'), 0)
         BETWEEN 1 AND len(string_split(scope, '/')) - 1
      THEN 'mg-' || string_split(scope, '/')[list_position(string_split(scope, '/'), 'managementGroups') + 1]
    WHEN string_split(scope, '/')[-1] <> '' THEN string_split(scope, '/')[-1]
    ELSE left(scope, 20)
  END AS scope_name FROM strings
