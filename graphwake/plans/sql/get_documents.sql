SELECT
    id,
    fields IS NOT NULL AS found,
    [f.vals[1] FOR f IN fields IF f.field = 'title'][1] AS title,
    len(flatten([f.vals FOR f IN fields]))::INT AS value_count,
    indexed_ts
FROM (SELECT DISTINCT base_uri AS id FROM reindex_requests WHERE base_uri IS NOT NULL)
LEFT JOIN search_docs USING (id)
