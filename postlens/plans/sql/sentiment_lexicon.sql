-- Lexicon score per distinct delivery.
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
dw AS (SELECT DISTINCT id, ingested_at, word FROM tokens),
sums AS (
  SELECT d.id, d.ingested_at, sum(l.polarity) AS total
  FROM dw d JOIN sentiment_words l ON d.word = l.word GROUP BY d.id, d.ingested_at
),
scores AS (
  SELECT n.id, n.ingested_at, n.cleaned, CAST(coalesce(s.total, 0) AS DOUBLE) AS sentiment_score
  FROM ntok n LEFT JOIN sums s ON n.id = s.id AND n.ingested_at = s.ingested_at
)
SELECT id, ingested_at, sentiment_score FROM scores
