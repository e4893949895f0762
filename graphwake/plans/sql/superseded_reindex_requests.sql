-- uses: reindex_walk
SELECT earlier.request_id, earlier.uri, earlier.is_recursive, max(later.request_id) AS superseded_by
FROM reindex_request_check AS earlier
JOIN reindex_walk AS visits ON visits.uri = earlier.uri
JOIN reindex_request_check AS later ON later.request_id = visits.request_id
WHERE later.request_id > earlier.request_id AND (later.is_recursive OR NOT earlier.is_recursive)
GROUP BY ALL
