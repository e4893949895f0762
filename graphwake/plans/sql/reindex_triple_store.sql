-- uses: reindex_steps
WITH updates AS (
    SELECT uri, max(step) AS step
    FROM reindex_steps
    JOIN indexable_resources USING (uri)
    WHERE indexable
    GROUP BY uri
)
SELECT DISTINCT triples.* EXCLUDE (doc_uri)
FROM triples
JOIN updates AS adding ON adding.uri = doc_uri
LEFT JOIN updates AS deleting ON deleting.uri = s
WHERE deleting.step IS NULL OR deleting.step <= adding.step
