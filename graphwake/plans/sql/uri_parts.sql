-- The repository and file path of every URI that a step can have.
-- uses: accepted_messages
WITH uris AS (
    SELECT uri FROM accepted_messages
    UNION SELECT doc_uri FROM triples
    UNION SELECT o FROM triples WHERE p = 'urn:repo#hasParent'
),
segments AS (
    SELECT uri, string_split(if(contains(uri, '//'), uri[instr(uri, '//') + 2:], uri[2:]), '/') AS pieces
    FROM uris
),
kept AS (
    SELECT
        uri,
        [piece FOR piece IN string_split(pieces[1], ':') || pieces[2:-2] IF trim(piece, ' ') <> '']
            || [if(len(pieces) = 1, '', pieces[-1])] AS pieces
    FROM segments
)
SELECT
    uri,
    CASE
        WHEN instr(uri, '/rest/') > 1 THEN uri[:instr(uri, '/rest/') + 5]
        WHEN contains(uri[9:], '/') THEN uri[:8 + instr(uri[9:], '/')]
        ELSE uri
    END AS repository,
    CASE WHEN NOT ends_with(uri, '/') THEN array_to_string(
        [replace(replace(replace(url_encode(piece), '%20', '+'), '%2A', '*'), '~', '%7E') FOR piece IN pieces],
        '/'
    ) END AS path
FROM kept
