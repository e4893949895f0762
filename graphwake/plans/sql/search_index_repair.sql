-- uses: search_index_audit
SELECT id, field, pos, value, if(state = 'missing', 'inserted', 'replaced') AS change
FROM search_documents
JOIN search_index_audit USING (id)
WHERE state IN ('missing', 'stale')
UNION ALL
SELECT id, field, pos::INT, value, 'kept'
FROM stored_values
JOIN search_index_audit USING (id)
WHERE state IN ('in_sync', 'no_content')
