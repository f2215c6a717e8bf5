-- Usage, purchase, refund and other cost per scope, month and currency.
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
  SELECT _source_scope, month, currency,
    coalesce(sum(CostInBillingCurrency) FILTER (WHERE ChargeType = 'Usage'), 0) AS usage_cost,
    coalesce(sum(CostInBillingCurrency) FILTER (WHERE ChargeType = 'Purchase'), 0) AS purchase_cost,
    coalesce(sum(CostInBillingCurrency) FILTER (WHERE ChargeType = 'Refund'), 0) AS refund_cost,
    coalesce(sum(CostInBillingCurrency) FILTER (WHERE ChargeType IS NULL
             OR ChargeType NOT IN ('Usage', 'Purchase', 'Refund')), 0) AS other_cost
  FROM lines GROUP BY ALL)
SELECT *, usage_cost + purchase_cost + refund_cost + other_cost AS net FROM per
