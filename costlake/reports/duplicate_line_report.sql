-- Keys seen more than once in the exports.
SELECT "Date", ResourceId, MeterId, SubscriptionId, source_scope, count(*) AS rows,
       count(DISTINCT u) AS distinct_rows, count(DISTINCT export_id) AS exports,
       count(DISTINCT CostInBillingCurrency) AS costs,
       arg_max(export_id, (exported_at, export_id, row_no)) AS kept_export_id,
       arg_max(row_no, (exported_at, export_id, row_no)) AS kept_row_no
FROM usage_lines u GROUP BY ALL HAVING count(*) > 1
