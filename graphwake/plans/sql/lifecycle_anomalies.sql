-- uses: accepted_messages
WITH compared AS (
    SELECT
        *,
        lag(seq) OVER history AS previous_seq,
        lag(action) OVER history = 'remove' AS after_removal,
        max(ts) OVER history AS latest_ts,
        lead(seq) OVER history IS NULL AS is_last
    FROM accepted_messages
    WINDOW history AS (PARTITION BY uri ORDER BY seq)
)
SELECT seq, 'overtaken' AS kind, uri, previous_seq, is_last FROM compared WHERE latest_ts > ts
UNION ALL
SELECT seq, if(action = 'remove', 'removed_twice', 'edit_after_removal'), uri, previous_seq, is_last
FROM compared
WHERE after_removal AND event_type IS DISTINCT FROM 'urn:repo#NODE_ADDED'
