-- Resources with at least one percent of their month's export rows (exact counts).
WITH rows AS (SELECT CAST(date_trunc('month', "Date") AS DATE) AS month, lower(ResourceId) AS resource FROM usage_lines),
totals AS (SELECT month, count(*) AS n FROM rows GROUP BY month)
SELECT r.month, r.resource, count(*) AS est_rows
FROM rows r JOIN totals t USING (month) WHERE r.resource IS NOT NULL
GROUP BY r.month, r.resource, t.n HAVING count(*) >= 0.01 * t.n
