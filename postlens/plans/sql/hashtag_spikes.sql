-- Hot or Normal per hashtag hour against the hashtag's own 0.95 velocity quantile.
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
tagged AS (
  SELECT coalesce(nullif(lower(tag), ''), 'no_hashtag') AS hashtag, created_ts
  FROM (SELECT unnest(CASE WHEN t IS NULL OR len(t) = 0 THEN [NULL::VARCHAR] ELSE t END) AS tag, created_ts
        FROM (SELECT regexp_extract_all(text, '#([\p{L}\p{M}\p{Nd}\p{Pc}]+)', 1) AS t, created_ts FROM parsed WHERE created_ts IS NOT NULL))
),
vol AS (
  SELECT hashtag, date_trunc('hour', created_ts) AS date, CAST(count(*) AS BIGINT) AS volume
  FROM tagged GROUP BY hashtag, date_trunc('hour', created_ts)
),
vel AS (
  SELECT hashtag, date, volume,
         volume - coalesce(lag(volume) OVER (PARTITION BY hashtag ORDER BY date), volume) AS velocity
  FROM vol
),
trend AS (
  SELECT hashtag, date, volume, velocity,
         CASE WHEN velocity > quantile_cont(velocity, 0.95) OVER (PARTITION BY hashtag) THEN 'Hot' ELSE 'Normal' END AS spike
  FROM vel
)
SELECT * FROM trend
