-- Monthly spend with marketplace publishers.
WITH lines AS (
  SELECT * EXCLUDE (rn), source_scope AS _source_scope, "Date" AS _cost_date,
         CAST(date_trunc('month', "Date") AS DATE) AS month, BillingCurrencyCode AS currency
  FROM (SELECT *, row_number() OVER (
          PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope
          ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
        FROM usage_lines)
  WHERE rn = 1
)
SELECT _source_scope, month, currency, PublisherName, sum(CostInBillingCurrency) AS cost, count(*) AS line_items
FROM lines WHERE PublisherType = 'Marketplace' GROUP BY ALL
