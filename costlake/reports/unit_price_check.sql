-- Usage charges whose cost differs from quantity times price.
WITH lines AS (
  SELECT * EXCLUDE (rn), source_scope AS _source_scope, "Date" AS _cost_date,
         CAST(date_trunc('month', "Date") AS DATE) AS month, BillingCurrencyCode AS currency
  FROM (SELECT *, row_number() OVER (
          PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope
          ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
        FROM usage_lines)
  WHERE rn = 1
)
SELECT _cost_date, ResourceId, MeterId, SubscriptionId, _source_scope, CostInBillingCurrency AS cost,
       Quantity * EffectivePrice AS expected, CostInBillingCurrency - Quantity * EffectivePrice AS diff
FROM lines
WHERE ChargeType = 'Usage' AND Quantity IS NOT NULL AND EffectivePrice IS NOT NULL
  AND CostInBillingCurrency IS NOT NULL
  AND abs(CostInBillingCurrency - Quantity * EffectivePrice) > 0.000001 + 0.000001 * abs(Quantity * EffectivePrice)
