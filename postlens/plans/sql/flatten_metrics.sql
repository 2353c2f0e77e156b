-- Engagement counts as columns per distinct delivery.
SELECT DISTINCT id, ingested_at,
       public_metrics.retweet_count AS public_metrics_retweet_count,
       public_metrics.reply_count AS public_metrics_reply_count,
       public_metrics.like_count AS public_metrics_like_count,
       public_metrics.quote_count AS public_metrics_quote_count
FROM feed_posts
