-- How late line items arrive per scope and usage day.
SELECT source_scope, "Date", count(*) AS rows, count(DISTINCT export_id) AS exports,
       min(exported_at) AS first_exported, max(exported_at) AS last_exported,
       count(*) FILTER (WHERE CAST(timezone('UTC', exported_at) AS DATE) - "Date" > 2) AS late_rows,
       CAST(max(CAST(timezone('UTC', exported_at) AS DATE) - "Date") AS INTEGER) AS max_lag
FROM usage_lines GROUP BY ALL
