-- The export store's initial files, without a seq, and every write that is attempted on it.
-- uses: graph_deliveries, uri_parts, load_exports
SELECT
    path || '.jcr.xml' AS path,
    uri,
    seq,
    depth,
    if(action = 'remove', 0, bytes) AS bytes,
    if(action = 'remove', sha256(''), sha256) AS sha256
FROM graph_deliveries
JOIN uri_parts USING (uri)
LEFT JOIN load_exports USING (uri)
WHERE path IS NOT NULL AND (action = 'remove' OR fetch_id IS NOT NULL)
UNION ALL
SELECT path, NULL, NULL, NULL, length(hex(content)) // 2, sha256(content)
FROM stored_files
WHERE sink = 'exports'
