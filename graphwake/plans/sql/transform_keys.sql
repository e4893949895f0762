-- uses: description_uris
WITH named AS (
    SELECT doc_uri, s, min(o) FILTER (o_kind = 'literal') AS key
    FROM triples
    WHERE p = 'urn:idx#hasIndexingTransformation'
    GROUP BY doc_uri, s
)
SELECT
    uri,
    coalesce(own.s, described.s) AS source_uri,
    if(own.s IS NOT NULL, own.key, described.key) AS transform_key,
    CASE
        WHEN source_uri IS NULL THEN 'absent' WHEN transform_key IS NULL THEN 'not_literal' ELSE 'found'
    END AS state
FROM (SELECT DISTINCT doc_uri AS uri FROM triples)
LEFT JOIN description_uris USING (uri)
LEFT JOIN named AS own ON own.doc_uri = uri AND own.s = uri
LEFT JOIN named AS described ON described.doc_uri = uri AND described.s = described_by
