-- uses: field_deliveries, reindex_steps
WITH writes AS (
    SELECT steps.uri AS id, steps.action, received_ts AS arrived, seq, NULL AS request_id
    FROM field_deliveries AS steps
    JOIN accepted_messages USING (seq)
    UNION ALL
    SELECT uri, 'update', requested_ts, NULL, request_id
    FROM reindex_steps
    JOIN reindex_requests USING (request_id)
    WHERE uri IN (SELECT id FROM expected_documents)
),
last_writes AS (
    SELECT *
    FROM writes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived DESC, request_id DESC NULLS LAST, seq DESC) = 1
),
documents AS (
    SELECT id, fields, seq, request_id FROM last_writes JOIN expected_documents USING (id) WHERE action = 'update'
    UNION ALL
    SELECT id, fields, NULL, NULL FROM search_docs ANTI JOIN last_writes USING (id)
)
SELECT id, len(flatten([f.vals FOR f IN fields]))::INT AS value_count, seq, request_id FROM documents
