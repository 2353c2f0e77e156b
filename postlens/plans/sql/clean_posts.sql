-- Cleaned text of every feed row, repeats included.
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
cleaned AS (SELECT id, ingested_at, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(s), 'https?://[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www\.[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '@[\p{L}\p{M}\p{Nd}\p{Pc}]+', ' ', 'g'), '#([\p{L}\p{M}\p{Nd}\p{Pc}]+)', '\1', 'g'), '[^\p{L}\p{Nl}\p{Nd}\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS cleaned FROM named)
SELECT f.id, f.ingested_at, f.text, c.cleaned FROM feed_posts f JOIN cleaned c ON f.id = c.id AND f.ingested_at = c.ingested_at
