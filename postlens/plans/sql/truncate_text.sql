-- Display text shortened to 70 characters per distinct delivery.
SELECT DISTINCT id, ingested_at, CASE WHEN length(text) > 70 THEN left(text, 67) || '...' ELSE text END AS short_text FROM feed_posts
