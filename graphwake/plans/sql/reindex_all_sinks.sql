-- uses: reindex_steps, update_outcomes
SELECT
    request_id,
    sink,
    coalesce(outcome, 'retrieval_failed') AS outcome,
    count(*) AS steps,
    count(DISTINCT uri) AS uris
FROM (SELECT *, unnest((SELECT list(sink) FROM sinks)) AS sink FROM reindex_steps)
LEFT JOIN update_outcomes USING (uri, sink)
GROUP BY ALL
