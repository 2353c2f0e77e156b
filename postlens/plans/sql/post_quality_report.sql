-- Validation counts of the landed feed per source.
WITH parsed AS (
  SELECT *,
         try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s, '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(substr(rpad(p.f, 6, '0'), 1, 6) AS BIGINT))
           - to_minutes(CASE WHEN p.z IN ('', 'Z') THEN 0
                             ELSE (CASE WHEN p.z[1] = '-' THEN -1 ELSE 1 END)
                                  * (CAST(p.z[2:3] AS INT) * 60 + CAST(p.z[5:6] AS INT)) END) AS created_ts
  FROM (SELECT *, CASE WHEN regexp_full_match(created_at, '\s*(\d{4})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\s*')
                       THEN regexp_extract(created_at, '\s*(\d{4})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\s*', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) END AS p
        FROM feed_posts)
)
SELECT source, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(count(*) - count(DISTINCT (id, ingested_at)) AS BIGINT) AS repeat_rows,
       CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS null_text,
       CAST(count(*) FILTER (WHERE text IS NOT NULL AND regexp_full_match(text, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blank_text,
       CAST(count(*) FILTER (WHERE created_ts IS NULL) AS BIGINT) AS bad_time,
       CAST(count(*) FILTER (WHERE author_id IS NULL) AS BIGINT) AS null_author,
       CAST(count(*) FILTER (WHERE lang IS NULL) AS BIGINT) AS null_lang,
       CAST(count(*) FILTER (WHERE created_ts IS NOT NULL AND CAST(ingested_at AS TIMESTAMP) > created_ts + INTERVAL 1 HOUR) AS BIGINT) AS late_rows
FROM parsed GROUP BY source
