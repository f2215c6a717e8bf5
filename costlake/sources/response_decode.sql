-- Typed daily cost rows of every page's latest HTTP 200 attempt whose body is valid JSON,
-- each value bound to the column name the page itself declares.
WITH chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY run_id, scope, start_date, end_date, page_no
             ORDER BY attempt DESC, fetched_at DESC, page_id DESC) AS rn
    FROM response_pages
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body))
  WHERE rn = 1
), entries AS (
  SELECT run_id, scope, start_date, end_date, page_no,
         CAST(json_extract_string(body, '$.properties.columns[*].name') AS VARCHAR[]) AS names,
         unnest(CAST(json_extract(body, '$.properties.rows') AS JSON[])) AS entry,
         generate_subscripts(CAST(json_extract(body, '$.properties.rows') AS JSON[]), 1) AS row_pos
  FROM chosen
  WHERE json_type(json_extract(body, '$.properties.rows')) = 'ARRAY'
)
SELECT run_id, scope, start_date, end_date, page_no, CAST(row_pos AS INTEGER) AS row_pos,
       TRY_CAST(CASE WHEN coalesce(list_position(names, 'PreTaxCost'), 0) > 0
              THEN json_extract_string(entry, '$[' || (list_position(names, 'PreTaxCost') - 1) || ']') END AS DOUBLE)
         AS PreTaxCost,
       TRY_CAST(CASE WHEN coalesce(list_position(names, 'UsageDate'), 0) > 0
              THEN json_extract_string(entry, '$[' || (list_position(names, 'UsageDate') - 1) || ']') END AS INTEGER)
         AS UsageDate,
       CASE WHEN coalesce(list_position(names, 'Currency'), 0) > 0
              THEN json_extract_string(entry, '$[' || (list_position(names, 'Currency') - 1) || ']') END AS Currency
FROM entries
