-- The search index's initial documents, one row per value.
SELECT id, field, generate_subscripts(vals, 1) - 1 AS pos, unnest(vals) AS value
FROM (SELECT id, unnest(fields, max_depth := 2) FROM search_docs)
