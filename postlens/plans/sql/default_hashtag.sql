-- Hashtag occurrences with untagged rows labelled no_hashtag.
WITH exploded AS (
  SELECT id, ingested_at, created_at,
         unnest(CASE WHEN t IS NULL OR len(t) = 0 THEN [NULL::STRUCT(pos INT, tag VARCHAR)]
                     ELSE list_transform(t, lambda x, i: {'pos': CAST(i - 1 AS INT), 'tag': lower(x)}) END) AS e
  FROM (SELECT id, ingested_at, created_at, regexp_extract_all(text, '#([\p{L}\p{M}\p{Nd}\p{Pc}]+)', 1) AS t FROM feed_posts)
)
SELECT id, ingested_at, e.pos AS pos, coalesce(nullif(e.tag, ''), 'no_hashtag') AS hashtag, created_at FROM exploded
