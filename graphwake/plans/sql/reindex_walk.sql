-- uses: reindex_request_check, container_trees
SELECT request_id, uri, 0 AS depth FROM reindex_request_check WHERE status = 200
UNION ALL
SELECT request_id, node, depth
FROM reindex_request_check
JOIN container_trees ON origin = uri
WHERE is_recursive AND depth > 0
