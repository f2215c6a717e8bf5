-- Charges present under two or more scopes.
WITH lines AS (
  SELECT * EXCLUDE (rn), source_scope AS _source_scope, "Date" AS _cost_date,
         CAST(date_trunc('month', "Date") AS DATE) AS month, BillingCurrencyCode AS currency
  FROM (SELECT *, row_number() OVER (
          PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope
          ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
        FROM usage_lines)
  WHERE rn = 1
)
SELECT _cost_date, ResourceId, MeterId, SubscriptionId, list_sort(list(DISTINCT _source_scope)) AS scopes,
       count(*) AS copies, max(CostInBillingCurrency) - min(CostInBillingCurrency) AS cost_spread
FROM lines GROUP BY _cost_date, ResourceId, MeterId, SubscriptionId
HAVING count(DISTINCT _source_scope) >= 2
