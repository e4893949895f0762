-- uses: indexable_resources, load_exports, uri_parts
WITH candidates AS (
    SELECT uri, path || '.jcr.xml' AS path, sha256
    FROM indexable_resources
    JOIN load_exports USING (uri)
    JOIN uri_parts USING (uri)
    WHERE indexable AND path IS NOT NULL
)
SELECT
    uri,
    path,
    CASE
        WHEN content IS NOT NULL THEN if(sha256(content) = sha256, 'same', 'differs')
        ELSE if(uri = min(uri) OVER (PARTITION BY path), 'inserted', 'path_taken')
    END AS result
FROM candidates
LEFT JOIN (SELECT * FROM stored_files WHERE sink = 'exports') USING (path)
