-- Monthly use of each reservation.
WITH lines AS (
  SELECT * EXCLUDE (rn), source_scope AS _source_scope, "Date" AS _cost_date,
         CAST(date_trunc('month', "Date") AS DATE) AS month, BillingCurrencyCode AS currency
  FROM (SELECT *, row_number() OVER (
          PARTITION BY "Date", ResourceId, MeterId, SubscriptionId, source_scope
          ORDER BY exported_at DESC, export_id DESC, row_no DESC) AS rn
        FROM usage_lines)
  WHERE rn = 1
)
SELECT ReservationId, month, currency, min(ReservationName) AS ReservationName, sum(Quantity) AS quantity,
       sum(CostInBillingCurrency) AS cost, count(DISTINCT lower(ResourceId)) AS resources,
       count(DISTINCT SubscriptionId) AS subscriptions
FROM lines WHERE PricingModel = 'Reservation' AND ReservationId IS NOT NULL GROUP BY ALL
