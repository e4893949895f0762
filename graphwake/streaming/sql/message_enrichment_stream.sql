-- uses: accepted_messages, indexable_resources, transform_keys
SELECT
    seq,
    messages.uri,
    CASE
        WHEN action = 'remove' THEN 'removal'
        WHEN indexable IS NULL THEN 'retrieval_failed'
        ELSE if(indexable, 'indexable', 'not_indexable')
    END AS state,
    triple_count,
    transform_key
FROM accepted_messages AS messages
LEFT JOIN (SELECT *, 'update' AS action FROM indexable_resources JOIN transform_keys USING (uri))
    USING (uri, action)
