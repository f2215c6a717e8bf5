-- Fetch problems per run.
WITH attempts AS (
  SELECT *, coalesce(http_status = 200 AND body IS NOT NULL AND json_valid(body), false) AS usable
  FROM response_pages
), st_chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY run_id, scope, start_date, end_date, page_no
             ORDER BY attempt DESC, fetched_at DESC, page_id DESC) AS rn
    FROM attempts WHERE usable)
  WHERE rn = 1
),
retried AS (
  SELECT run_id, count(*) AS retried_pages FROM (
    SELECT run_id, scope, start_date, end_date, page_no FROM response_pages
    GROUP BY ALL HAVING count(DISTINCT attempt) > 1) GROUP BY run_id
), failed AS (
  SELECT run_id, count(*) AS failed_requests FROM (
    WITH attempts AS (
      SELECT *, coalesce(http_status = 200 AND body IS NOT NULL AND json_valid(body), false) AS usable
      FROM response_pages
    ), chosen AS (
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
      FROM pages p LEFT JOIN chosen c USING (run_id, scope, start_date, end_date, page_no)
    ), requests AS (
      SELECT run_id, scope, start_date, end_date,
             CAST(count(*) AS INTEGER) AS pages, CAST(sum(attempts) AS INTEGER) AS attempts,
             CAST(sum(n_rows) AS BIGINT) AS data_rows, min(page_no) AS min_page, max(page_no) AS max_page,
             count(*) FILTER (WHERE NOT has_chosen) AS missing,
             arg_min_null(last_error, page_no) FILTER (WHERE NOT has_chosen) AS error,
             arg_max_null(next_link, page_no) AS last_next
      FROM page_outcomes GROUP BY ALL
    )
    SELECT run_id, scope, start_date, end_date, pages, attempts, data_rows,
           CASE WHEN missing > 0 OR min_page <> 1 OR max_page <> pages OR coalesce(last_next, '') <> '' THEN 'failed'
                WHEN data_rows = 0 THEN 'empty' ELSE 'ok' END AS status,
           error
    FROM requests
    
  ) WHERE status = 'failed' GROUP BY run_id
)
SELECT run_id, count(*) AS attempts,
       count(*) FILTER (WHERE http_status = 429) AS throttled,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       count(*) FILTER (WHERE http_status = 404) AS not_found,
       count(*) FILTER (WHERE http_status = 200 AND NOT usable) AS bad_bodies,
       CAST(coalesce(any_value(r.retried_pages), 0) AS BIGINT) AS retried_pages,
       CAST(coalesce(any_value(f.failed_requests), 0) AS BIGINT) AS failed_requests
FROM attempts a LEFT JOIN retried r USING (run_id) LEFT JOIN failed f USING (run_id)
GROUP BY run_id
