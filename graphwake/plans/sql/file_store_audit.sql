-- uses: indexable_resources, uri_parts
WITH stems AS (
    SELECT path AS stem, count(*) AS resources, min(uri) AS uri
    FROM indexable_resources
    JOIN uri_parts USING (uri)
    WHERE indexable AND path IS NOT NULL
    GROUP BY path
),
expected AS (
    SELECT 'snapshots' AS sink, stem || '.nt' AS path, resources, uri FROM stems
    UNION ALL
    SELECT 'exports', stem || '.jcr.xml', resources, uri FROM stems
)
SELECT
    sink,
    path,
    CASE
        WHEN uri IS NULL THEN if(bytes = 0, 'tombstone', 'orphan')
        WHEN bytes IS NULL THEN 'missing'
        ELSE if(bytes = 0, 'empty', 'present')
    END AS state,
    coalesce(resources, 0) AS resources,
    uri,
    bytes
FROM expected
FULL JOIN (SELECT sink, path, length(hex(content)) // 2 AS bytes FROM stored_files) USING (sink, path)
