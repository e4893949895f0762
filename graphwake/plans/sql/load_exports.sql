SELECT uri, fetch_id, octet_length(content) AS bytes, sha256(content) AS sha256
FROM (SELECT * FROM export_documents QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY uri))
WHERE status = 200 AND content IS NOT NULL
