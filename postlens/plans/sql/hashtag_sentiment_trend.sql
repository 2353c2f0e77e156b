-- Hourly volume and valence sentiment per hashtag.
WITH RECURSIVE em AS (
  SELECT CAST(row_number() OVER (ORDER BY length(emoji) DESC, emoji) AS INT) AS k, emoji,
         ' ' || replace(name, ' ', '_') || ' ' AS r
  FROM emoji_names WHERE emoji <> ''
),
src AS (SELECT DISTINCT id, ingested_at, text FROM feed_posts),
rep(id, ingested_at, s, k) AS (
  SELECT id, ingested_at, coalesce(text, ''), 0 FROM src
  UNION ALL
  SELECT rep.id, rep.ingested_at, replace(rep.s, em.emoji, em.r), rep.k + 1
  FROM rep JOIN em ON em.k = rep.k + 1
),
named AS (SELECT id, ingested_at, s FROM rep WHERE k = (SELECT count(*) FROM em)),
cleaned AS (SELECT id, ingested_at, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(s), 'https?://[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www\.[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '@[\p{L}\p{M}\p{Nd}\p{Pc}]+', ' ', 'g'), '#([\p{L}\p{M}\p{Nd}\p{Pc}]+)', '\1', 'g'), '[^\p{L}\p{Nl}\p{Nd}\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS cleaned FROM named),
tokens AS (
  SELECT id, ingested_at, CAST(pos AS INT) AS pos, word
  FROM (SELECT id, ingested_at, unnest(range(len(w))) AS pos, unnest(w) AS word
        FROM (SELECT id, ingested_at, list_filter(string_split(cleaned, ' '), lambda y: y <> '') AS w FROM cleaned))
),
ntok AS (
  SELECT id, ingested_at, cleaned, len(list_filter(string_split(cleaned, ' '), lambda y: y <> '')) AS n FROM cleaned
),
lab AS (
  SELECT t.id, t.ingested_at, t.pos, t.word, l.polarity AS p, v.kind, v.intensity
  FROM tokens t LEFT JOIN sentiment_words l ON t.word = l.word LEFT JOIN valence_shifters v ON t.word = v.word
),
ctx AS (
  SELECT *,
    (count(*) FILTER (WHERE kind = 'negator') OVER wb + count(*) FILTER (WHERE kind = 'negator') OVER wa) % 2 AS neg,
    count(*) FILTER (WHERE kind = 'amplifier') OVER wb + count(*) FILTER (WHERE kind = 'amplifier') OVER wa AS amp,
    count(*) FILTER (WHERE kind = 'de-amplifier') OVER wb + count(*) FILTER (WHERE kind = 'de-amplifier') OVER wa AS deamp,
    count(*) FILTER (WHERE kind = 'adversative') OVER wb AS adv_before,
    count(*) FILTER (WHERE kind = 'adversative') OVER wa AS adv_after
  FROM lab
  WINDOW wb AS (PARTITION BY id, ingested_at ORDER BY pos ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         wa AS (PARTITION BY id, ingested_at ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING)
),
contrib AS (
  SELECT id, ingested_at,
         p * (1 + (0.8 * amp * (1 - neg) + 0.25 * adv_before)
                - least(1, 0.8 * (deamp + amp * neg) + 0.25 * adv_after)) * (1 - 2 * neg) AS c
  FROM ctx WHERE p IS NOT NULL
),
sums AS (SELECT id, ingested_at, sum(c) AS total FROM contrib GROUP BY id, ingested_at),
scores AS (
  SELECT n.id, n.ingested_at, n.cleaned,
         CASE WHEN n.n = 0 THEN 0.0 ELSE CAST(coalesce(s.total, 0) AS DOUBLE) / sqrt(n.n) END AS sentiment_score
  FROM ntok n LEFT JOIN sums s ON n.id = s.id AND n.ingested_at = s.ingested_at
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
        FROM feed_posts)
),
rows_scored AS (
  SELECT p.text, p.created_ts, s.sentiment_score, CASE WHEN s.sentiment_score IS NULL OR isnan(s.sentiment_score) THEN NULL
              WHEN s.sentiment_score < -0.1 THEN 'Negative'
              WHEN s.sentiment_score < 0.1 THEN 'Neutral' ELSE 'Positive' END AS sentiment_label
  FROM parsed p JOIN scores s ON p.id = s.id AND p.ingested_at = s.ingested_at
  WHERE p.created_ts IS NOT NULL
),
occ AS (
  SELECT coalesce(nullif(lower(tag), ''), 'no_hashtag') AS hashtag, date_trunc('hour', created_ts) AS date,
         sentiment_score, sentiment_label
  FROM (SELECT unnest(CASE WHEN t IS NULL OR len(t) = 0 THEN [NULL::VARCHAR] ELSE t END) AS tag, created_ts, sentiment_score, sentiment_label
        FROM (SELECT regexp_extract_all(text, '#([\p{L}\p{M}\p{Nd}\p{Pc}]+)', 1) AS t, * FROM rows_scored))
)
SELECT hashtag, date, CAST(count(*) AS BIGINT) AS volume, avg(sentiment_score) AS mean_score,
       CAST(count(*) FILTER (WHERE sentiment_label = 'Positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE sentiment_label = 'Negative') AS BIGINT) AS negative
FROM occ GROUP BY hashtag, date
