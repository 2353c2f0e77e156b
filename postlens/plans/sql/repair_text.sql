-- Text with null replaced by the empty string, per distinct delivery.
SELECT DISTINCT id, ingested_at, coalesce(text, '') AS repaired FROM feed_posts
