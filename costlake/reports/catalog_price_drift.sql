-- Charged unit prices against the catalog list price per meter and month.
WITH lines AS (
  SELECT * EXCLUDE (rn), source_scope AS _source_scope, "Date" AS _cost_date,
         CAST(date_trunc('month', "Date") AS DATE) AS month, BillingCurrencyCode AS currency
  FROM (SELECT *, row_number() OVER (
          PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope
          ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
        FROM usage_lines)
  WHERE rn = 1
)
SELECT l.MeterId, month, any_value(c.unit_price) AS list_price, count(*) AS lines,
       min(EffectivePrice) AS min_price, max(EffectivePrice) AS max_price, avg(EffectivePrice) AS avg_price,
       CASE WHEN any_value(c.unit_price) <> 0 THEN 1 - avg(EffectivePrice) / any_value(c.unit_price) END AS discount,
       count(*) FILTER (WHERE EffectivePrice > c.unit_price) AS above_list
FROM lines l JOIN meter_catalog c ON l.MeterId = c.MeterId
WHERE ChargeType = 'Usage' AND EffectivePrice IS NOT NULL
GROUP BY l.MeterId, month
