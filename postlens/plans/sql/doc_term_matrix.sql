-- Sparse term-count vectors per post id over the whole vocabulary.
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
all_tokens AS (
  SELECT t.id, t.ingested_at, t.pos, t.word
  FROM feed_posts f JOIN tokens t ON f.id = t.id AND f.ingested_at = t.ingested_at
),
dtc AS (
  SELECT id, word, CAST(count(*) AS BIGINT) AS n FROM all_tokens
  WHERE word NOT IN (SELECT word FROM stopword_lists WHERE word IS NOT NULL)
  GROUP BY id, word
),
vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY sum(n) DESC, word) - 1 AS INT) AS idx
  FROM dtc GROUP BY word
)
SELECT d.id, CAST((SELECT count(*) FROM vocab) AS INT) AS size,
       list(v.idx ORDER BY v.idx) AS indices, list(CAST(d.n AS DOUBLE) ORDER BY v.idx) AS counts
FROM dtc d JOIN vocab v ON d.word = v.word
GROUP BY d.id
