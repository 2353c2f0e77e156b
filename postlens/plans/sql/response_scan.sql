-- One post row per element of each readable 200 search page.
WITH ok AS (
  SELECT page_id, fetched_at,
         from_json(json_extract(body, '$.data'),
                   '[{"id": "VARCHAR", "text": "VARCHAR", "author_id": "VARCHAR", "created_at": "VARCHAR", "lang": "VARCHAR",
                      "public_metrics": {"retweet_count": "BIGINT", "reply_count": "BIGINT", "like_count": "BIGINT", "quote_count": "BIGINT"}}]') AS data
  FROM search_pages
  WHERE http_status = 200 AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END
),
el AS (
  SELECT page_id, fetched_at, unnest(list_transform(data, lambda x, i: {'pos': CAST(i - 1 AS INT), 'e': x})) AS u FROM ok
),
rows AS (
  SELECT page_id, u.pos AS pos, u.e.id AS id, u.e.text AS text, u.e.author_id AS author_id, u.e.created_at AS created_at,
         coalesce(u.e.lang, 'en') AS lang,
         u.e.public_metrics.retweet_count AS public_metrics_retweet_count,
         u.e.public_metrics.reply_count AS public_metrics_reply_count,
         u.e.public_metrics.like_count AS public_metrics_like_count,
         u.e.public_metrics.quote_count AS public_metrics_quote_count,
         fetched_at
  FROM el
)
SELECT page_id, pos, id, text, author_id, created_at, lang, public_metrics_retweet_count, public_metrics_reply_count,
       public_metrics_like_count, public_metrics_quote_count
FROM rows
