-- uses: graph_deliveries
WITH titles AS (
    SELECT doc_uri AS uri, min(o) AS own_title
    FROM triples
    WHERE s = doc_uri AND p = 'urn:dc#title' AND o_kind = 'literal'
    GROUP BY doc_uri
)
SELECT
    uri,
    CASE WHEN arg_max(action, seq) = 'update' THEN min(own_title) END AS title,
    count(*) FILTER (action = 'update') AS updates,
    count(*) FILTER (action = 'remove') AS removals,
    count(*) FILTER (action = 'update' AND own_title IS NULL) AS failures
FROM graph_deliveries
LEFT JOIN titles USING (uri)
GROUP BY uri
