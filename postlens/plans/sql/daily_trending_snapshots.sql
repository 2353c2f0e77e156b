-- Top ten trending hashtags as known at the end of each UTC day.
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
known AS (
  SELECT coalesce(nullif(lower(tag), ''), 'no_hashtag') AS hashtag, created_ts, CAST(ingested_at AS TIMESTAMP) AS arrived
  FROM (SELECT unnest(CASE WHEN t IS NULL OR len(t) = 0 THEN [NULL::VARCHAR] ELSE t END) AS tag, created_ts, ingested_at
        FROM (SELECT regexp_extract_all(text, '#([\p{L}\p{M}\p{Nd}\p{Pc}]+)', 1) AS t, created_ts, ingested_at FROM parsed
              WHERE created_ts IS NOT NULL AND ingested_at IS NOT NULL))
),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(created_ts AS DATE)), max(CAST(created_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM known
),
vol AS (
  SELECT d.day, k.hashtag, date_trunc('hour', k.created_ts) AS date, count(*) AS volume
  FROM days d JOIN known k ON CAST(k.created_ts AS DATE) <= d.day AND CAST(k.arrived AS DATE) <= d.day
  GROUP BY d.day, k.hashtag, date_trunc('hour', k.created_ts)
),
vel AS (
  SELECT day, hashtag, volume,
         volume - coalesce(lag(volume) OVER (PARTITION BY day, hashtag ORDER BY date), volume) AS velocity
  FROM vol
),
summary AS (
  SELECT day, hashtag, CAST(sum(volume) AS BIGINT) AS total_volume, CAST(max(velocity) AS BIGINT) AS peak_velocity
  FROM vel GROUP BY day, hashtag
)
SELECT day, rank, hashtag, total_volume, peak_velocity
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY peak_velocity DESC, hashtag) AS INT) AS rank FROM summary)
WHERE rank <= 10
