-- Landed feed as read back from its CSV export: strings, NA read as null.
SELECT nullif(id, 'NA') AS id, nullif(author_id, 'NA') AS author_id, nullif(text, 'NA') AS text,
       nullif(created_at, 'NA') AS created_at, nullif(lang, 'NA') AS lang, nullif(source, 'NA') AS source,
       CAST(public_metrics.retweet_count AS VARCHAR) AS public_metrics_retweet_count,
       CAST(public_metrics.reply_count AS VARCHAR) AS public_metrics_reply_count,
       CAST(public_metrics.like_count AS VARCHAR) AS public_metrics_like_count,
       CAST(public_metrics.quote_count AS VARCHAR) AS public_metrics_quote_count,
       strftime(CAST(ingested_at AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%fZ') AS ingested_at
FROM feed_posts
