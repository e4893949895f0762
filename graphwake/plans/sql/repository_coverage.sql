-- uses: indexable_resources, transform_keys, uri_parts
WITH types AS (
    SELECT DISTINCT doc_uri AS uri, o AS rdf_type
    FROM triples
    WHERE s = doc_uri AND p = 'urn:rdf#type' AND o_kind = 'uri'
    UNION ALL
    SELECT uri, '(all)' FROM indexable_resources
),
totals AS (
    SELECT
        repository,
        rdf_type,
        count(*) AS resources,
        count(*) FILTER (marks.indexable) AS indexable,
        count(*) FILTER (marks.indexable AND state = 'found') AS keyed,
        count(*) FILTER (marks.indexable AND uri IN (SELECT id FROM search_docs)) AS in_search,
        count(*) FILTER (marks.indexable AND uri IN (SELECT s FROM store_triples)) AS in_store
    FROM types
    JOIN indexable_resources AS marks USING (uri)
    JOIN transform_keys USING (uri)
    JOIN uri_parts USING (uri)
    GROUP BY repository, rdf_type
)
SELECT *, in_search / nullif(indexable, 0) AS search_share FROM totals
