-- Daily cost against the previous calendar day.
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
SELECT d._source_scope, d.Currency, d._cost_date, d.PreTaxCost AS cost, p.PreTaxCost AS prev_cost,
       d.PreTaxCost - p.PreTaxCost AS change,
       CASE WHEN p.PreTaxCost <> 0 THEN (d.PreTaxCost - p.PreTaxCost) / p.PreTaxCost END AS pct
FROM daily d LEFT JOIN daily p
  ON d._source_scope = p._source_scope AND d.Currency IS NOT DISTINCT FROM p.Currency
 AND p._cost_date = d._cost_date - 1
