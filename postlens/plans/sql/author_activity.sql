-- Per author over current versions: posts, distinct hashtags, mentions made, likes, mean valence score.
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
latest AS (
  SELECT id, v.author_id, v.text, v.created_at, v.lang, v.public_metrics, v.source, v.ingested_at,
         deliveries, first_ingested_at
  FROM (SELECT id, arg_max({'author_id': author_id, 'text': text, 'created_at': created_at, 'lang': lang,
                            'public_metrics': public_metrics, 'source': source, 'ingested_at': ingested_at}, ingested_at) AS v,
               CAST(count(*) AS BIGINT) AS deliveries, min(ingested_at) AS first_ingested_at
        FROM feed_posts GROUP BY id)
),
per_post AS (
  SELECT l.author_id, s.sentiment_score, len(regexp_extract_all(l.text, '@[\p{L}\p{M}\p{Nd}\p{Pc}]+', 0)) AS mentions,
         coalesce(l.public_metrics.like_count, 0) AS likes
  FROM latest l JOIN scores s ON l.id = s.id AND l.ingested_at = s.ingested_at
  WHERE l.author_id IS NOT NULL
),
tags AS (
  SELECT author_id, count(DISTINCT tag) AS n
  FROM (SELECT author_id, unnest(list_transform(regexp_extract_all(text, '#([\p{L}\p{M}\p{Nd}\p{Pc}]+)', 1), lambda x: lower(x))) AS tag
        FROM latest WHERE author_id IS NOT NULL)
  GROUP BY author_id
)
SELECT p.author_id, CAST(count(*) AS BIGINT) AS posts, CAST(coalesce(any_value(t.n), 0) AS BIGINT) AS distinct_hashtags,
       CAST(sum(p.mentions) AS BIGINT) AS mentions_made, CAST(sum(p.likes) AS BIGINT) AS likes,
       avg(p.sentiment_score) AS mean_score
FROM per_post p LEFT JOIN tags t ON p.author_id = t.author_id
GROUP BY p.author_id
