WITH attempts AS (
    SELECT 'rdf' AS source, uri, '' AS transform_key, fetch_id, status FROM rdf_bodies
    UNION ALL SELECT 'transform', uri, transform_key, fetch_id, status FROM transform_results
    UNION ALL SELECT 'export', uri, '', fetch_id, status FROM export_documents
),
compared AS (
    SELECT
        source,
        coalesce(status, 0) AS status,
        row_number() OVER address = 1 AS is_current,
        first(status) OVER address AS current_status
    FROM attempts
    WINDOW address AS (PARTITION BY source, uri, transform_key ORDER BY fetch_id DESC)
)
SELECT
    source,
    status,
    status = 200 AS usable,
    count(*) AS attempts,
    count(*) FILTER (is_current) AS standing,
    count(*) FILTER (status <> 200 AND current_status = 200) AS healed
FROM compared
GROUP BY source, status
