-- Lifetime of each resource per currency.
WITH lines AS (
  SELECT * EXCLUDE (rn), source_scope AS _source_scope, "Date" AS _cost_date,
         CAST(date_trunc('month', "Date") AS DATE) AS month, BillingCurrencyCode AS currency
  FROM (SELECT *, row_number() OVER (
          PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope
          ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
        FROM usage_lines)
  WHERE rn = 1
)
SELECT lower(ResourceId) AS resource, currency, min(_cost_date) AS first_date, max(_cost_date) AS last_date,
       CAST(count(DISTINCT _cost_date) AS INTEGER) AS active_days, sum(CostInBillingCurrency) AS cost,
       CAST(count(DISTINCT _source_scope) AS INTEGER) AS scopes
FROM lines WHERE ResourceId IS NOT NULL GROUP BY ALL
