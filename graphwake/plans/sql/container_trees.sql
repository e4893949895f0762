-- Every container with itself and all that it reaches, at the fewest links.
-- uses: container_children
WITH RECURSIVE routes AS (
    SELECT DISTINCT parent AS origin, parent AS node, [parent] AS seen FROM container_children
    UNION ALL
    SELECT origin, child, list_append(seen, child)
    FROM routes
    JOIN container_children ON parent = node
    WHERE NOT list_contains(seen, child)
)
SELECT origin, node, (min(len(seen)) - 1)::INT AS depth FROM routes GROUP BY origin, node
