-- Requested tag of each stored page and its validity.
SELECT page_id, tag, coalesce(regexp_full_match(tag, '#?[A-Za-z0-9_]{1,50}'), false) AS is_valid
FROM (SELECT page_id, regexp_replace(query, ' lang:en$', '') AS tag FROM search_pages)
