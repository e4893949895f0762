-- uses: field_deliveries
WITH steps AS (
    SELECT uri AS id, seq, if(action = 'remove', 'removed', 'written') AS effect FROM field_deliveries
    UNION ALL
    SELECT uri, seq, 'unindexed'
    FROM parent_cascade
    JOIN indexable_resources USING (uri)
    WHERE action = 'update' AND NOT indexable
),
final AS (
    SELECT
        id,
        coalesce(effect, 'untouched') AS state,
        seq,
        CASE state WHEN 'written' THEN expected.fields WHEN 'untouched' THEN search_docs.fields END AS fields
    FROM (SELECT * FROM steps QUALIFY seq = max(seq) OVER (PARTITION BY id))
    LEFT JOIN expected_documents AS expected USING (id)
    FULL JOIN search_docs USING (id)
    WHERE search_docs.id IS NOT NULL OR effect = 'written'
)
SELECT id, state, seq, coalesce(len(flatten([f.vals FOR f IN fields])), 0)::INT AS value_count FROM final
