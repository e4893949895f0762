SELECT DISTINCT o AS parent, doc_uri AS child
FROM triples
WHERE s = doc_uri AND p = 'urn:repo#hasParent' AND o_kind = 'uri'
