SELECT
    doc_uri AS uri,
    bool_or(is_type AND o = 'urn:idx#Indexable' AND s IN (doc_uri, doc_uri || '/fcr:metadata')) AS indexable,
    bool_or(is_type AND o = 'urn:repo#NonRdfSourceDescription' AND s = doc_uri)
        AND NOT contains(doc_uri, '/repo:system/') AS binary_description,
    count(*) AS triple_count
FROM (SELECT DISTINCT *, p = 'urn:rdf#type' AND o_kind = 'uri' AS is_type FROM triples)
GROUP BY doc_uri
