-- The steps that reach a sink that needs no more than the graph.
-- uses: parent_cascade
SELECT *
FROM parent_cascade
WHERE action = 'remove' OR uri IN (SELECT uri FROM indexable_resources WHERE indexable)
