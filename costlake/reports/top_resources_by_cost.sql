-- The ten costliest resources per scope, month and currency.
WITH lines AS (
  SELECT * EXCLUDE (rn), source_scope AS _source_scope, "Date" AS _cost_date,
         CAST(date_trunc('month', "Date") AS DATE) AS month, BillingCurrencyCode AS currency
  FROM (SELECT *, row_number() OVER (
          PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope
          ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
        FROM usage_lines)
  WHERE rn = 1
),
per AS (
  SELECT _source_scope, month, currency, lower(ResourceId) AS resource, sum(CostInBillingCurrency) AS cost
  FROM lines WHERE ResourceId IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT _source_scope, month, currency,
         CAST(row_number() OVER (PARTITION BY _source_scope, month, currency
                                 ORDER BY cost DESC NULLS LAST, resource) AS INTEGER) AS rank,
         resource, cost
  FROM per) WHERE rank <= 10
