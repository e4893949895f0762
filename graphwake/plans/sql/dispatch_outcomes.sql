-- uses: dispatch_plan, uri_parts
SELECT
    repository,
    sink,
    outcome,
    count(*) AS steps,
    count(*) FILTER (depth > 0) AS cascaded,
    count(DISTINCT uri) AS uris,
    max(seq) AS last_seq
FROM dispatch_plan
JOIN uri_parts USING (uri)
GROUP BY ALL
