-- Feed rows created within the 24 hours before the latest creation time.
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
),
recent AS (
  SELECT * FROM parsed
  WHERE created_ts IS NOT NULL
    AND created_ts > (SELECT max(created_ts) FROM parsed) - INTERVAL 24 HOUR
    AND created_ts <= (SELECT max(created_ts) FROM parsed)
)
SELECT id, author_id, text, created_at, lang, source, ingested_at, created_ts FROM recent
