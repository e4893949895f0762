-- Every write to the history folder, before any is overwritten.
-- uses: field_deliveries
SELECT
    string_split(steps.uri, '/')[-1] || '@' || strftime(make_timestamp(epoch_us(received_ts)), '%Y%m%d%H%M%S')
        AS name,
    steps.uri,
    seq,
    depth,
    CASE WHEN steps.action = 'remove' OR len(fields) = 0 THEN '' ELSE '{' || array_to_string(
        [f.field || '=[' || coalesce(array_to_string(f.vals, ', '), '') || ']' FOR f IN fields], ', '
    ) || '}' END AS text
FROM field_deliveries AS steps
LEFT JOIN named_fields USING (uri)
JOIN accepted_messages USING (seq)
WHERE NOT ends_with(steps.uri, '/')
