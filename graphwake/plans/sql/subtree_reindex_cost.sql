-- uses: container_trees, indexable_resources
SELECT
    origin AS uri,
    count(*) AS visited,
    count(*) FILTER (resources.indexable) AS indexable,
    count(*) FILTER (resources.uri IS NULL) AS without_graph,
    sum(resources.triple_count)::BIGINT AS triple_count,
    max(depth) AS height
FROM container_trees
LEFT JOIN indexable_resources AS resources ON resources.uri = node
GROUP BY origin
