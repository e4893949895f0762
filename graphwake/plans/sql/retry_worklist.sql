-- uses: dispatch_plan
WITH ending AS (
    SELECT *, arg_max(outcome, seq) OVER (PARTITION BY sink, uri) AS last_outcome FROM dispatch_plan
),
last_run AS (
    SELECT *
    FROM ending
    WHERE last_outcome IN ('retrieval_failed', 'error_no_content')
    QUALIFY bool_and(outcome = last_outcome) OVER (PARTITION BY sink, uri ORDER BY seq DESC)
)
SELECT
    sink,
    last_run.uri,
    outcome,
    count(*) AS failures,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    arg_min(received_ts, seq) AS waiting_since
FROM last_run
JOIN accepted_messages USING (seq)
GROUP BY ALL
