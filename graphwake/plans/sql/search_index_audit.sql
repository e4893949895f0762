-- uses: search_documents, stored_values
WITH differences AS (
    SELECT id, count(DISTINCT field) AS differing
    FROM search_documents AS expected
    FULL JOIN stored_values AS kept USING (id, field, pos)
    WHERE expected.value IS DISTINCT FROM kept.value
    GROUP BY ALL
),
judged AS (
    SELECT
        id,
        CASE
            WHEN indexable IS NULL THEN 'orphan'
            WHEN NOT indexable THEN 'unmarked'
            WHEN id NOT IN (SELECT id FROM expected_documents) THEN 'no_content'
            WHEN fields IS NULL THEN 'missing'
            WHEN differing > 0 THEN 'stale'
            ELSE 'in_sync'
        END AS state,
        fields IS NOT NULL AS stored,
        differing
    FROM (SELECT uri AS id, indexable FROM indexable_resources)
    FULL JOIN search_docs USING (id)
    LEFT JOIN differences USING (id)
    WHERE indexable OR fields IS NOT NULL
)
SELECT id, state, stored, CASE state WHEN 'stale' THEN differing WHEN 'in_sync' THEN 0 END::INT AS fields_differing
FROM judged
