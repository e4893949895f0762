-- uses: accepted_messages
WITH mentions AS (
    SELECT DISTINCT seq, uri, trim(unnest(string_split(properties, ',')), ' ') AS property
    FROM accepted_messages
    WHERE action = 'update'
)
SELECT
    property,
    count(*) AS messages,
    count(DISTINCT uri) AS uris,
    count(*) FILTER (named = 1) AS alone,
    property IN (SELECT predicate FROM field_mappings) AS mapped
FROM (SELECT *, count(*) OVER (PARTITION BY seq) AS named FROM mentions WHERE property <> '')
GROUP BY property
