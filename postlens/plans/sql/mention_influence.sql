-- Mentions received, distinct mentioners and mentions made per vertex.
WITH edges AS (
  SELECT author_id AS src, e.m AS dst, id, ingested_at, e.pos AS pos
  FROM (SELECT author_id, id, ingested_at,
               unnest(list_transform(regexp_extract_all(text, '@[\p{L}\p{M}\p{Nd}\p{Pc}]+', 0), lambda x, i: {'pos': CAST(i - 1 AS INT), 'm': x})) AS e
        FROM feed_posts WHERE author_id IS NOT NULL)
),
v AS (SELECT src AS name FROM edges UNION SELECT dst FROM edges),
inn AS (SELECT dst AS name, count(*) AS received, count(DISTINCT src) AS mentioners FROM edges GROUP BY dst),
outn AS (SELECT src AS name, count(*) AS made FROM edges GROUP BY src)
SELECT v.name, CAST(coalesce(inn.received, 0) AS BIGINT) AS mentions_received,
       CAST(coalesce(inn.mentioners, 0) AS BIGINT) AS mentioners,
       CAST(coalesce(outn.made, 0) AS BIGINT) AS mentions_made
FROM v LEFT JOIN inn ON v.name = inn.name LEFT JOIN outn ON v.name = outn.name
