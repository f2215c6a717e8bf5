-- Days three or more standard deviations from the previous 28 days.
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
),
scored AS (
  SELECT d._source_scope, d.Currency, d._cost_date, any_value(d.PreTaxCost) AS cost,
         avg(p.PreTaxCost) AS baseline_mean, stddev_samp(p.PreTaxCost) AS baseline_std,
         CAST(count(p.PreTaxCost) AS INTEGER) AS baseline_days
  FROM daily d LEFT JOIN daily p
    ON d._source_scope = p._source_scope AND d.Currency IS NOT DISTINCT FROM p.Currency
   AND p._cost_date BETWEEN d._cost_date - 28 AND d._cost_date - 1
  GROUP BY d._source_scope, d.Currency, d._cost_date)
SELECT *, (cost - baseline_mean) / baseline_std AS z FROM scored
WHERE baseline_days >= 7 AND baseline_std > 0 AND abs((cost - baseline_mean) / baseline_std) >= 3
