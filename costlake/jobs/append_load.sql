-- Every valid run's batch appended once: a bag union without matching.
WITH dec_chosen AS (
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
  FROM dec_chosen
  WHERE json_type(json_extract(body, '$.properties.rows')) = 'ARRAY'
),
decoded AS (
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
),
attempts AS (
  SELECT *, coalesce(http_status = 200 AND body IS NOT NULL AND json_valid(body), false) AS usable
  FROM response_pages
), st_chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY run_id, scope, start_date, end_date, page_no
             ORDER BY attempt DESC, fetched_at DESC, page_id DESC) AS rn
    FROM attempts WHERE usable)
  WHERE rn = 1
), pages AS (
  SELECT run_id, scope, start_date, end_date, page_no, count(*) AS attempts,
         arg_max_null(error, (attempt, fetched_at, page_id)) AS last_error
  FROM attempts GROUP BY ALL
), page_outcomes AS (
  SELECT p.*, c.page_id IS NOT NULL AS has_chosen,
         CASE WHEN json_type(json_extract(c.body, '$.properties.rows')) = 'ARRAY'
              THEN json_array_length(json_extract(c.body, '$.properties.rows')) ELSE 0 END AS n_rows,
         json_extract_string(c.body, '$.properties.nextLink') AS next_link
  FROM pages p LEFT JOIN st_chosen c USING (run_id, scope, start_date, end_date, page_no)
), requests AS (
  SELECT run_id, scope, start_date, end_date,
         CAST(count(*) AS INTEGER) AS pages, CAST(sum(attempts) AS INTEGER) AS attempts,
         CAST(sum(n_rows) AS BIGINT) AS data_rows, min(page_no) AS min_page, max(page_no) AS max_page,
         count(*) FILTER (WHERE NOT has_chosen) AS missing,
         arg_min_null(last_error, page_no) FILTER (WHERE NOT has_chosen) AS error,
         arg_max_null(next_link, page_no) AS last_next
  FROM page_outcomes GROUP BY ALL
),
statuses AS (
SELECT run_id, scope, start_date, end_date, pages, attempts, data_rows,
       CASE WHEN missing > 0 OR min_page <> 1 OR max_page <> pages OR coalesce(last_next, '') <> '' THEN 'failed'
            WHEN data_rows = 0 THEN 'empty' ELSE 'ok' END AS status,
       error
FROM requests
),
runs AS (
  SELECT * FROM load_runs
  WHERE len(list_filter(list_transform(
          string_split(scopes, ','), lambda x: trim(x, E' \t')), lambda x: x <> '')) > 0
    AND coalesce(CASE mode
      WHEN 'yesterday' THEN as_of IS NOT NULL
      WHEN 'date' THEN target_date IS NOT NULL
      WHEN 'days' THEN as_of IS NOT NULL AND days >= 1
      WHEN 'range' THEN start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
      WHEN 'lifetime' THEN as_of IS NOT NULL
      ELSE false END, false)
),
dated AS (
  SELECT d.*, r.mode, r.started_at, r.use_merge,
         CASE WHEN d.UsageDate BETWEEN 10000000 AND 99999999
              THEN try_strptime(CAST(d.UsageDate AS VARCHAR), '%Y%m%d')::DATE END AS own_date
  FROM decoded d
  JOIN statuses s USING (run_id, scope, start_date, end_date)
  JOIN runs r USING (run_id)
  WHERE s.status = 'ok'
),
batches AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, scope, cost_date, Currency
                                 ORDER BY page_no DESC, row_pos DESC, start_date DESC) AS k
    FROM (SELECT *, CASE WHEN mode IN ('yesterday', 'date', 'days') THEN coalesce(own_date, start_date)
                         ELSE own_date END AS cost_date FROM dated)
    WHERE cost_date IS NOT NULL)
  WHERE k = 1
),
SELECT scope AS _source_scope, CASE
    WHEN coalesce(list_position(string_split(scope, '/'), 'subscriptions'), 0)
         BETWEEN 1 AND len(string_split(scope, '/')) - 1
      THEN 'subscription-' || left(string_split(scope, '/')[list_position(string_split(scope, '/'), 'subscriptions') + 1], 8)
    WHEN coalesce(list_position(string_split(scope, '/'), 'managementGroups'), 0)
         BETWEEN 1 AND len(string_split(scope, '/')) - 1
      THEN 'mg-' || string_split(scope, '/')[list_position(string_split(scope, '/'), 'managementGroups') + 1]
    WHEN string_split(scope, '/')[-1] <> '' THEN string_split(scope, '/')[-1]
    ELSE left(scope, 20)
  END AS _source_scope_name, cost_date AS _cost_date, Currency,
       PreTaxCost, UsageDate, started_at AS _ingestion_timestamp,
       CAST(timezone('UTC', started_at) AS DATE) AS _ingestion_date
FROM batches
