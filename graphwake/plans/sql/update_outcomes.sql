-- What becomes of an update of each resource at each sink.
-- uses: indexable_resources, transform_keys, named_fields, load_exports
SELECT
    uri,
    sink,
    CASE
        WHEN NOT indexable THEN 'skip_not_indexable'
        WHEN content_type = 'NAMEDFIELDS' AND state <> 'found' THEN 'error_no_content'
        WHEN content_type = 'NAMEDFIELDS' AND uri NOT IN (SELECT uri FROM named_fields)
            THEN 'retrieval_failed'
        WHEN content_type = 'JCRXML_PERSISTENCE' AND uri NOT IN (SELECT uri FROM load_exports)
            THEN 'retrieval_failed'
        WHEN writes_files AND ends_with(uri, '/') THEN 'rejected'
        ELSE 'update'
    END AS outcome
FROM (SELECT *, unnest((SELECT list(sinks) FROM sinks), max_depth := 2) FROM indexable_resources)
JOIN transform_keys USING (uri)
