-- uses: container_trees, indexable_resources
WITH roots AS (
    SELECT doc_uri AS origin
    FROM triples
    WHERE s = doc_uri AND p = 'urn:rdf#type' AND o = 'urn:repo#RepositoryRoot' AND o_kind = 'uri'
),
reached AS (
    SELECT origin AS root, origin AS uri, 0 AS depth FROM roots
    UNION
    SELECT origin, node, depth FROM container_trees SEMI JOIN roots USING (origin)
)
SELECT uri, root, depth, indexable AND root IS NULL AS missed
FROM indexable_resources
LEFT JOIN reached USING (uri)
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY depth, root) = 1
