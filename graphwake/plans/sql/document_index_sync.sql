-- uses: field_deliveries
SELECT
    'resources' AS index_name,
    'resource' AS index_type,
    uri AS id,
    seq,
    len(fields)::INT AS field_count,
    len(flatten([f.vals FOR f IN fields]))::INT AS value_count
FROM (SELECT * FROM field_deliveries QUALIFY seq = max(seq) OVER (PARTITION BY uri))
JOIN named_fields USING (uri)
WHERE action = 'update'
