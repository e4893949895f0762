-- uses: parent_cascade, update_outcomes
SELECT
    seq,
    depth,
    sink,
    uri,
    CASE
        WHEN action = 'update' THEN coalesce(outcome, 'retrieval_failed')
        WHEN writes_files AND ends_with(uri, '/') THEN 'rejected'
        ELSE 'remove'
    END AS outcome
FROM (SELECT *, unnest((SELECT list(sinks) FROM sinks), max_depth := 2) FROM parent_cascade)
LEFT JOIN update_outcomes USING (uri, sink)
