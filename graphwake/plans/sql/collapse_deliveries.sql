-- uses: dispatch_plan
SELECT
    sink,
    seq,
    depth,
    uri,
    outcome,
    if(collapse IN ('LAST', 'FIRST'), count(*) OVER (PARTITION BY sink, uri), 1) AS stands_for
FROM dispatch_plan
JOIN sinks USING (sink)
WHERE outcome IN ('update', 'remove')
QUALIFY CASE collapse
    WHEN 'FIRST' THEN row_number() OVER (PARTITION BY sink, uri ORDER BY seq, depth DESC) = 1
    WHEN 'LAST' THEN row_number() OVER (PARTITION BY sink, uri ORDER BY seq DESC, depth) = 1
    ELSE true
END
