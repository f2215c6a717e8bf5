-- Display names shared by several registered scopes.
SELECT CASE
    WHEN coalesce(list_position(string_split(scope_id, '/'), 'subscriptions'), 0)
         BETWEEN 1 AND len(string_split(scope_id, '/')) - 1
      THEN 'subscription-' || left(string_split(scope_id, '/')[list_position(string_split(scope_id, '/'), 'subscriptions') + 1], 8)
    WHEN coalesce(list_position(string_split(scope_id, '/'), 'managementGroups'), 0)
         BETWEEN 1 AND len(string_split(scope_id, '/')) - 1
      THEN 'mg-' || string_split(scope_id, '/')[list_position(string_split(scope_id, '/'), 'managementGroups') + 1]
    WHEN string_split(scope_id, '/')[-1] <> '' THEN string_split(scope_id, '/')[-1]
    ELSE left(scope_id, 20)
  END AS scope_name, list_sort(list(DISTINCT scope_id)) AS scopes,
       list_sort(list(DISTINCT scope_kind)) AS kinds
FROM billing_scopes GROUP BY 1 HAVING count(DISTINCT scope_id) >= 2
