-- Hashtag pairs of current posts and their Jaccard similarity.
WITH latest AS (
  SELECT id, v.author_id, v.text, v.created_at, v.lang, v.public_metrics, v.source, v.ingested_at,
         deliveries, first_ingested_at
  FROM (SELECT id, arg_max({'author_id': author_id, 'text': text, 'created_at': created_at, 'lang': lang,
                            'public_metrics': public_metrics, 'source': source, 'ingested_at': ingested_at}, ingested_at) AS v,
               CAST(count(*) AS BIGINT) AS deliveries, min(ingested_at) AS first_ingested_at
        FROM feed_posts GROUP BY id)
),
tagged AS (
  SELECT id, unnest(list_distinct(list_transform(regexp_extract_all(text, '#([\p{L}\p{M}\p{Nd}\p{Pc}]+)', 1), lambda x: lower(x)))) AS hashtag
  FROM latest
)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts,
       count(*) / ((SELECT count(*) FROM tagged x WHERE x.hashtag = a.hashtag)
                   + (SELECT count(*) FROM tagged x WHERE x.hashtag = b.hashtag) - count(*)) AS jaccard
FROM tagged a JOIN tagged b ON a.id = b.id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag
