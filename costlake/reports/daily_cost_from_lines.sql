-- Pre-tax cost per scope, cost date and currency from the current line items.
WITH lines AS (
  SELECT * EXCLUDE (rn), source_scope AS _source_scope, "Date" AS _cost_date,
         CAST(date_trunc('month', "Date") AS DATE) AS month, BillingCurrencyCode AS currency
  FROM (SELECT *, row_number() OVER (
          PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope
          ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
        FROM usage_lines)
  WHERE rn = 1
),
daily AS (
  SELECT _source_scope, _cost_date, currency AS Currency, sum(CostInBillingCurrency) AS PreTaxCost,
         count(*) AS line_items
  FROM lines GROUP BY ALL
)
SELECT _source_scope, CASE
    WHEN coalesce(list_position(string_split(_source_scope, '/'), 'subscriptions'), 0)
         BETWEEN 1 AND len(string_split(_source_scope, '/')) - 1
      THEN 'subscription-' || left(string_split(_source_scope, '/')[list_position(string_split(_source_scope, '/'), 'subscriptions') + 1], 8)
    WHEN coalesce(list_position(string_split(_source_scope, '/'), 'managementGroups'), 0)
         BETWEEN 1 AND len(string_split(_source_scope, '/')) - 1
      THEN 'mg-' || string_split(_source_scope, '/')[list_position(string_split(_source_scope, '/'), 'managementGroups') + 1]
    WHEN string_split(_source_scope, '/')[-1] <> '' THEN string_split(_source_scope, '/')[-1]
    ELSE left(_source_scope, 20)
  END AS _source_scope_name,
       _cost_date, Currency, PreTaxCost, line_items
FROM daily
