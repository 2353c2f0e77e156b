-- Posts, authors and summed engagement per hashtag over current versions.
WITH latest AS (
  SELECT id, v.author_id, v.text, v.created_at, v.lang, v.public_metrics, v.source, v.ingested_at,
         deliveries, first_ingested_at
  FROM (SELECT id, arg_max({'author_id': author_id, 'text': text, 'created_at': created_at, 'lang': lang,
                            'public_metrics': public_metrics, 'source': source, 'ingested_at': ingested_at}, ingested_at) AS v,
               CAST(count(*) AS BIGINT) AS deliveries, min(ingested_at) AS first_ingested_at
        FROM feed_posts GROUP BY id)
),
tagged AS (
  SELECT id, author_id, public_metrics, unnest(list_distinct(list_transform(regexp_extract_all(text, '#([\p{L}\p{M}\p{Nd}\p{Pc}]+)', 1), lambda x: lower(x)))) AS hashtag
  FROM latest
)
SELECT hashtag, CAST(count(DISTINCT id) AS BIGINT) AS posts, CAST(count(DISTINCT author_id) AS BIGINT) AS authors,
       CAST(sum(coalesce(public_metrics.like_count, 0)) AS BIGINT) AS likes,
       CAST(sum(coalesce(public_metrics.retweet_count, 0)) AS BIGINT) AS retweets,
       CAST(sum(coalesce(public_metrics.reply_count, 0)) AS BIGINT) AS replies,
       CAST(sum(coalesce(public_metrics.quote_count, 0)) AS BIGINT) AS quotes
FROM tagged GROUP BY hashtag
