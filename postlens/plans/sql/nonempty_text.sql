-- Feed rows whose text is neither null nor empty.
SELECT id, author_id, text, created_at, lang, source, ingested_at FROM feed_posts WHERE text <> ''
