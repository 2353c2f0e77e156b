-- Current version of each post id.
WITH latest AS (
  SELECT id, v.author_id, v.text, v.created_at, v.lang, v.public_metrics, v.source, v.ingested_at,
         deliveries, first_ingested_at
  FROM (SELECT id, arg_max({'author_id': author_id, 'text': text, 'created_at': created_at, 'lang': lang,
                            'public_metrics': public_metrics, 'source': source, 'ingested_at': ingested_at}, ingested_at) AS v,
               CAST(count(*) AS BIGINT) AS deliveries, min(ingested_at) AS first_ingested_at
        FROM feed_posts GROUP BY id)
)
SELECT * FROM latest
