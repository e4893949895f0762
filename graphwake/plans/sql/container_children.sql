SELECT DISTINCT
    doc_uri AS parent,
    o AS child,
    o IN (SELECT doc_uri FROM triples) AS harvested,
    o = doc_uri OR starts_with(o, doc_uri || '/') OR starts_with(o, doc_uri || '#') AS nested
FROM triples
WHERE p = 'urn:ldp#contains' AND o_kind = 'uri'
