-- uses: field_deliveries
WITH last_steps AS (
    SELECT uri AS id, max(seq) AS seq, arg_max(action, seq) AS action FROM field_deliveries GROUP BY uri
),
documents AS (
    SELECT id, fields, seq FROM expected_documents JOIN last_steps USING (id) WHERE action = 'update'
    UNION ALL
    SELECT id, fields, NULL FROM search_docs ANTI JOIN last_steps USING (id)
)
SELECT id, field, (generate_subscripts(vals, 1) - 1)::INT AS pos, unnest(vals) AS value, seq
FROM (SELECT id, seq, unnest(fields, max_depth := 2) FROM documents)
