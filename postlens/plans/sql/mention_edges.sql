-- One edge per mention occurrence.
WITH edges AS (
  SELECT author_id AS src, e.m AS dst, id, ingested_at, e.pos AS pos
  FROM (SELECT author_id, id, ingested_at,
               unnest(list_transform(regexp_extract_all(text, '@[\p{L}\p{M}\p{Nd}\p{Pc}]+', 0), lambda x, i: {'pos': CAST(i - 1 AS INT), 'm': x})) AS e
        FROM feed_posts WHERE author_id IS NOT NULL)
)
SELECT src, dst, id, ingested_at, pos FROM edges
