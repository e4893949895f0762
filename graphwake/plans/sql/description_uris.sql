WITH piece AS (SELECT '( *; *[^ ;="]+ *= *("[^"]*"|[^ ;="]+))*' AS parameters)
SELECT
    uri,
    arg_max(regexp_extract(link_value, '<([^>]*)>', 1), pos) FILTER (
        regexp_full_match(
            link_value,
            (SELECT ' *<[^>]*>' || parameters || ' *; *rel *= *("describedby"|describedby)' || parameters || ' *'
             FROM piece)
        )
    ) AS described_by,
    coalesce(described_by, uri) AS fetch_uri
FROM link_headers
GROUP BY uri
