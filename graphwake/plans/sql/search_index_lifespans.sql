-- uses: field_deliveries
WITH events AS (
    SELECT uri AS id, seq, action FROM field_deliveries
    UNION ALL
    SELECT id, NULL, 'update' FROM search_docs
),
compared AS (
    SELECT *, lag(action, 1, 'remove') OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS previous FROM events
),
numbered AS (
    SELECT *, count(*) FILTER (previous = 'remove') OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS period
    FROM compared
    WHERE 'update' IN (action, previous)
)
SELECT
    id,
    period::INT AS period,
    min(seq) FILTER (previous = 'remove') AS from_seq,
    min(seq) FILTER (action = 'remove') AS to_seq,
    count(seq) FILTER (action = 'update') AS writes
FROM numbered
GROUP BY ALL
