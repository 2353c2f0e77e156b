-- Audit row per stored search page.
WITH p AS (
  SELECT *, regexp_replace(query, ' lang:en$', '') AS tag,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
  FROM search_pages
),
o AS (
  SELECT *,
         CASE WHEN readable THEN coalesce(json_array_length(body, '$.data'), 0) ELSE 0 END AS n_data,
         CASE WHEN http_status = 429 THEN 'rate_limited'
              WHEN http_status <> 200 THEN 'error'
              WHEN NOT readable THEN 'unreadable'
              WHEN coalesce(CASE WHEN readable THEN json_array_length(body, '$.data') END, 0) = 0 THEN 'empty'
              ELSE 'ok' END AS outcome
  FROM p
)
SELECT page_id, fetched_at, tag, coalesce(regexp_full_match(tag, '#?[A-Za-z0-9_]{1,50}'), false) AS is_valid,
       http_status, outcome, CAST(CASE WHEN outcome = 'ok' THEN n_data ELSE 0 END AS BIGINT) AS posts,
       coalesce(rate_limit_remaining < 10, false) AS low_quota
FROM o
