-- uses: accepted_messages
WITH compared AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY uri ORDER BY ts, seq) + INTERVAL 5 MINUTES AS after_pause
    FROM accepted_messages
    WHERE ts IS NOT NULL
)
SELECT
    uri,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS messages,
    max(seq) AS last_seq,
    arg_max(action, seq) AS last_action
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY uri ORDER BY ts, seq) AS burst FROM compared)
GROUP BY uri, burst
