-- uses: reindex_steps, expected_documents
WITH written AS (
    SELECT id, fields, request_id
    FROM expected_documents
    JOIN (SELECT uri AS id, max(request_id) AS request_id FROM reindex_steps GROUP BY uri) USING (id)
),
documents AS (
    SELECT * FROM written UNION ALL SELECT id, fields, NULL FROM search_docs ANTI JOIN written USING (id)
)
SELECT id, field, (generate_subscripts(vals, 1) - 1)::INT AS pos, unnest(vals) AS value, request_id
FROM (SELECT id, request_id, unnest(fields, max_depth := 2) FROM documents)
