-- Seven-day trailing average with missing days as zero.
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
SELECT d._source_scope, d.Currency, d._cost_date, coalesce(sum(p.PreTaxCost), 0) / 7 AS avg_7d,
       CAST(count(*) AS INTEGER) AS days_with_cost
FROM daily d JOIN daily p
  ON d._source_scope = p._source_scope AND d.Currency IS NOT DISTINCT FROM p.Currency
 AND p._cost_date BETWEEN d._cost_date - 6 AND d._cost_date
GROUP BY d._source_scope, d.Currency, d._cost_date
