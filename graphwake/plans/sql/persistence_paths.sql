-- uses: uri_parts
SELECT uri, path, count(path) OVER (PARTITION BY path) AS sharing
FROM uri_parts
WHERE uri IN (SELECT uri FROM accepted_messages UNION SELECT doc_uri FROM triples)
