-- Every English current post under each of its hashtags, newest first.
WITH latest AS (
  SELECT id, v.author_id, v.text, v.created_at, v.lang, v.public_metrics, v.source, v.ingested_at,
         deliveries, first_ingested_at
  FROM (SELECT id, arg_max({'author_id': author_id, 'text': text, 'created_at': created_at, 'lang': lang,
                            'public_metrics': public_metrics, 'source': source, 'ingested_at': ingested_at}, ingested_at) AS v,
               CAST(count(*) AS BIGINT) AS deliveries, min(ingested_at) AS first_ingested_at
        FROM feed_posts GROUP BY id)
),
parsed AS (
  SELECT *,
         try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s, '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(substr(rpad(p.f, 6, '0'), 1, 6) AS BIGINT))
           - to_minutes(CASE WHEN p.z IN ('', 'Z') THEN 0
                             ELSE (CASE WHEN p.z[1] = '-' THEN -1 ELSE 1 END)
                                  * (CAST(p.z[2:3] AS INT) * 60 + CAST(p.z[5:6] AS INT)) END) AS created_ts
  FROM (SELECT *, CASE WHEN regexp_full_match(created_at, '\s*(\d{4})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\s*')
                       THEN regexp_extract(created_at, '\s*(\d{4})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\s*', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) END AS p
        FROM latest)
),
tagged AS (
  SELECT *, unnest(list_distinct(list_transform(regexp_extract_all(text, '#([\p{L}\p{M}\p{Nd}\p{Pc}]+)', 1), lambda x: lower(x)))) AS hashtag
  FROM parsed WHERE lang = 'en'
)
SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY created_ts DESC NULLS LAST, id) AS INT) AS rank,
       id, author_id, text, created_at, created_ts, lang
FROM tagged
