-- uses: container_trees
SELECT
    there.origin AS uri,
    min(there.node) AS group_uri,
    count(*) AS group_size,
    count(parent) > 0 AS self_link
FROM container_trees AS there
JOIN container_trees AS back ON back.origin = there.node AND back.node = there.origin
LEFT JOIN container_children ON parent = there.origin AND child = there.origin
GROUP BY there.origin
HAVING group_size > 1 OR self_link
