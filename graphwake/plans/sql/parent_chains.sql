-- For each binary's description, the parents that its update cascades to.
-- uses: indexable_resources
WITH RECURSIVE parents AS (
    SELECT uri AS child, min(o) AS parent
    FROM triples
    JOIN indexable_resources ON uri = doc_uri
    WHERE binary_description AND s = doc_uri AND p = 'urn:repo#hasParent' AND o_kind = 'uri'
    GROUP BY uri
),
chains AS (
    SELECT child AS origin, 0 AS depth, child AS reached, [child] AS seen FROM parents
    UNION ALL
    SELECT origin, depth + 1, parent, list_append(seen, parent)
    FROM chains
    JOIN parents ON child = reached
    WHERE NOT list_contains(seen, parent)
)
SELECT origin, depth, reached FROM chains WHERE depth > 0
