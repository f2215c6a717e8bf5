-- Running month-to-date cost per scope and currency.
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
SELECT _source_scope, Currency, _cost_date, PreTaxCost AS cost,
       sum(PreTaxCost) OVER w AS mtd, CAST(count(*) OVER w AS INTEGER) AS days_in_mtd
FROM daily
WINDOW w AS (PARTITION BY _source_scope, Currency, date_trunc('month', _cost_date) ORDER BY _cost_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
