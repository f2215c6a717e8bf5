-- Weekly cost with the change against the previous week.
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
weeks AS (
  SELECT _source_scope, Currency, CAST(date_trunc('week', _cost_date) AS DATE) AS week, sum(PreTaxCost) AS cost
  FROM daily GROUP BY ALL)
SELECT w._source_scope, w.Currency, w.week, w.cost, p.cost AS prev_cost, w.cost - p.cost AS change
FROM weeks w LEFT JOIN weeks p
  ON w._source_scope = p._source_scope AND w.Currency IS NOT DISTINCT FROM p.Currency AND p.week = w.week - 7
