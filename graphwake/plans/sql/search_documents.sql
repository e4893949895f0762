-- uses: expected_documents
SELECT id, field, (generate_subscripts(vals, 1) - 1)::INT AS pos, unnest(vals) AS value, 1::FLOAT AS boost
FROM (SELECT id, unnest(fields, max_depth := 2) FROM expected_documents)
