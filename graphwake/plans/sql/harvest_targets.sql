-- uses: parent_cascade, transform_keys
WITH updated AS (
    SELECT uri, steps, coalesce(described_by, uri) AS description, indexable, source_uri, transform_key
    FROM (SELECT uri, count(*) AS steps FROM parent_cascade WHERE action = 'update' GROUP BY uri)
    LEFT JOIN description_uris USING (uri)
    LEFT JOIN indexable_resources USING (uri)
    LEFT JOIN transform_keys USING (uri)
)
SELECT uri, 'rdf' AS kind, description AS url, steps FROM updated
UNION ALL
SELECT uri, 'export', description || '/fcr:export?skipBinary=true', steps FROM updated WHERE indexable
UNION ALL
SELECT uri, 'transform', source_uri || '/fcr:transform/' || transform_key, steps
FROM updated
WHERE indexable AND transform_key IS NOT NULL
