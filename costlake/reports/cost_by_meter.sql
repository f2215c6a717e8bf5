-- Monthly cost and quantity per meter category, subcategory and name.
WITH lines AS (
  SELECT * EXCLUDE (rn), source_scope AS _source_scope, "Date" AS _cost_date,
         CAST(date_trunc('month', "Date") AS DATE) AS month, BillingCurrencyCode AS currency
  FROM (SELECT *, row_number() OVER (
          PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope
          ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
        FROM usage_lines)
  WHERE rn = 1
)
SELECT _source_scope, month, currency, MeterCategory, MeterSubCategory, MeterName,
       sum(CostInBillingCurrency) AS cost, sum(Quantity) AS quantity,
       CASE WHEN count(DISTINCT UnitOfMeasure) = 1 THEN max(UnitOfMeasure) END AS unit
FROM lines GROUP BY ALL
