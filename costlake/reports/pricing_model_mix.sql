-- Monthly cost per pricing model with its share of the group.
WITH lines AS (
  SELECT * EXCLUDE (rn), source_scope AS _source_scope, "Date" AS _cost_date,
         CAST(date_trunc('month', "Date") AS DATE) AS month, BillingCurrencyCode AS currency
  FROM (SELECT *, row_number() OVER (
          PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope
          ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
        FROM usage_lines)
  WHERE rn = 1
),
per AS (SELECT _source_scope, month, currency, PricingModel, sum(CostInBillingCurrency) AS cost FROM lines GROUP BY ALL)
SELECT *, CASE WHEN sum(cost) OVER w <> 0 THEN cost / sum(cost) OVER w END AS share
FROM per WINDOW w AS (PARTITION BY _source_scope, month, currency)
