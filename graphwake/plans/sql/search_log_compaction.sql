-- uses: field_deliveries
WITH entries AS (
    SELECT
        *,
        seq <= (SELECT max(seq) FROM change_events WHERE received_ts < TIMESTAMPTZ '2025-03-24 00:00:00+00')
            AS is_old
    FROM field_deliveries
)
SELECT seq, uri, action FROM entries WHERE is_old IS NOT TRUE
UNION ALL
SELECT seq, uri, action
FROM (SELECT * FROM entries WHERE is_old QUALIFY seq = max(seq) OVER (PARTITION BY uri))
WHERE action = 'update' OR uri IN (SELECT id FROM search_docs)
