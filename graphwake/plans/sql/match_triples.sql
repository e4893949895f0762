SELECT 'parents' AS pattern, * FROM store_triples WHERE p = 'urn:repo#hasParent'
UNION
SELECT 'books', * FROM store_triples WHERE p = 'urn:rdf#type' AND o = 'urn:work#Book' AND o_kind = 'uri'
UNION
SELECT 'topic', * FROM store_triples WHERE o = 'velmorith' AND o_kind = 'literal'
UNION
SELECT 'bulk', *
FROM store_triples
WHERE s = 'http://archive.lumbrith.example:8080/rest/ingest' AND s_kind = 'uri'
