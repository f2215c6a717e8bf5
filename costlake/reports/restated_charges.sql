-- Charges whose cost changed between exports.
WITH per_export AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope, export_id
                                 ORDER BY row_no DESC) AS rn
    FROM usage_lines) WHERE rn = 1
), per_key AS (
  SELECT "Date", ResourceId, MeterId, SubscriptionId, source_scope,
         arg_min(CostInBillingCurrency, (exported_at, export_id)) AS first_cost,
         arg_max(CostInBillingCurrency, (exported_at, export_id)) AS final_cost,
         count(DISTINCT export_id) AS exports, count(DISTINCT CostInBillingCurrency) AS costs
  FROM per_export GROUP BY ALL
)
SELECT "Date", ResourceId, MeterId, SubscriptionId, source_scope, first_cost, final_cost,
       final_cost - first_cost AS delta, exports
FROM per_key WHERE exports >= 2 AND costs >= 2
