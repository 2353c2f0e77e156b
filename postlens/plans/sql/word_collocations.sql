-- Neighbouring words of current posts and the log-likelihood ratio of their meeting by chance.
WITH RECURSIVE em AS (
  SELECT CAST(row_number() OVER (ORDER BY length(emoji) DESC, emoji) AS INT) AS k, emoji,
         ' ' || replace(name, ' ', '_') || ' ' AS r
  FROM emoji_names WHERE emoji <> ''
),
src AS (SELECT id, max(ingested_at) AS ingested_at, arg_max({'t': text}, ingested_at).t AS text FROM feed_posts GROUP BY id),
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
pairs AS (
  SELECT first_word, second_word, count(*) AS pairs
  FROM (SELECT word AS first_word, lead(word) OVER (PARTITION BY id ORDER BY pos) AS second_word FROM tokens)
  WHERE second_word IS NOT NULL GROUP BY ALL
),
cells AS (
  SELECT *, CAST(sum(pairs) OVER () AS DOUBLE) AS n, CAST(sum(pairs) OVER (PARTITION BY first_word) AS DOUBLE) AS f,
         CAST(sum(pairs) OVER (PARTITION BY second_word) AS DOUBLE) AS s
  FROM pairs
),
scored AS (
  SELECT *, 2 * (pairs * ln(pairs * n / (f * s)) + CASE WHEN f > pairs THEN (f - pairs) * ln((f - pairs) * n / (f * (n - s))) ELSE 0 END
                 + CASE WHEN s > pairs THEN (s - pairs) * ln((s - pairs) * n / ((n - f) * s)) ELSE 0 END
                 + CASE WHEN n - f - s + pairs > 0 THEN (n - f - s + pairs) * ln((n - f - s + pairs) * n / ((n - f) * (n - s))) ELSE 0 END) AS g
  FROM cells
)
SELECT first_word, second_word, CAST(pairs AS BIGINT) AS pairs, round(CASE WHEN pairs * n < f * s THEN -g ELSE g END, 3) AS score
FROM scored
