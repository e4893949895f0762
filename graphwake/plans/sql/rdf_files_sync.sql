-- uses: graph_deliveries, uri_parts, ntriples_dump
WITH written AS (
    SELECT path || '.nt' AS path, uri, seq, if(action = 'remove', 0, bytes)::BIGINT AS bytes
    FROM graph_deliveries
    JOIN uri_parts USING (uri)
    LEFT JOIN (SELECT doc_uri AS uri, sum(strlen(line) + 1) AS bytes FROM ntriples_dump GROUP BY ALL) USING (uri)
    WHERE path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC, depth) = 1
)
SELECT * FROM written
UNION ALL
SELECT path, NULL, NULL, length(hex(content)) // 2
FROM stored_files
ANTI JOIN written USING (path)
WHERE sink = 'snapshots'
