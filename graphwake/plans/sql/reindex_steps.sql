-- The updates that the requests make, numbered in the order in which they are made.
-- uses: reindex_walk, parent_chains
WITH steps AS (
    SELECT request_id, depth AS level, uri AS visited, 0 AS height, uri FROM reindex_walk
    UNION ALL
    SELECT request_id, reindex_walk.depth, uri, parent_chains.depth, reached
    FROM reindex_walk
    JOIN parent_chains ON origin = uri
)
SELECT request_id, uri, row_number() OVER (ORDER BY request_id, level, visited, height DESC) AS step
FROM steps
