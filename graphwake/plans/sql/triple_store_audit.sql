-- uses: indexable_resources
WITH expected AS (
    SELECT * EXCLUDE (doc_uri) FROM triples WHERE doc_uri IN (SELECT uri FROM indexable_resources WHERE indexable)
),
sides AS (
    SELECT s, 'both' AS side FROM (FROM expected INTERSECT FROM store_triples)
    UNION ALL SELECT s, 'expected' FROM (FROM expected EXCEPT FROM store_triples)
    UNION ALL SELECT s, 'stored' FROM (FROM store_triples EXCEPT FROM expected)
)
SELECT
    s,
    CASE list(DISTINCT side)
        WHEN ['expected'] THEN 'absent' WHEN ['stored'] THEN 'orphan' WHEN ['both'] THEN 'in_sync' ELSE 'stale'
    END AS state,
    count(*) FILTER (side = 'both') AS matching,
    count(*) FILTER (side = 'expected') AS missing,
    count(*) FILTER (side = 'stored') AS surplus
FROM sides
GROUP BY s
