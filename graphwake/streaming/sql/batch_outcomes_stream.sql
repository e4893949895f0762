-- uses: dispatch_plan
SELECT
    CASE
        WHEN seq <= (SELECT max(seq) FROM change_events WHERE epoch(received_ts) < epoch(DATE '2025-03-12')) THEN 1
        WHEN seq <= (SELECT max(seq) FROM change_events WHERE epoch(received_ts) < epoch(DATE '2025-03-21')) THEN 2
        ELSE 3
    END AS batch,
    sink,
    outcome,
    count(*) AS steps,
    count(*) FILTER (depth > 0) AS cascaded,
    max(seq) AS last_seq
FROM dispatch_plan
GROUP BY 1, 2, 3
