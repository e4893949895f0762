-- uses: named_fields
SELECT uri, field, (generate_subscripts(vals, 1) - 1)::INT AS pos, unnest(vals) AS value
FROM (SELECT uri, unnest(fields, max_depth := 2) FROM named_fields)
