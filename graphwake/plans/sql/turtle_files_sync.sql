-- uses: graph_deliveries, uri_parts
WITH graphs AS (
    SELECT doc_uri AS uri, 'update' AS action, count(DISTINCT (s, s_kind)) AS subjects, count(*) AS statements
    FROM (SELECT DISTINCT * FROM triples)
    GROUP BY doc_uri
)
SELECT
    path || '.ttl' AS path,
    uri,
    seq,
    coalesce(subjects, 0) AS subject_count,
    coalesce(statements, 0) AS triple_count
FROM graph_deliveries
JOIN uri_parts USING (uri)
LEFT JOIN graphs USING (uri, action)
WHERE path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC, depth) = 1
