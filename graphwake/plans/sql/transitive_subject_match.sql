WITH RECURSIVE links AS (SELECT DISTINCT s, p, o FROM store_triples WHERE s_kind = 'uri' AND o_kind = 'uri'),
routes AS (
    SELECT s AS work, o AS concept, [o] AS seen FROM links WHERE p = 'urn:dc#subject'
    UNION ALL
    SELECT work, o, list_append(seen, o)
    FROM routes
    JOIN links ON s = concept
    WHERE p = 'urn:work#broader' AND NOT list_contains(seen, o)
)
SELECT work, concept, (min(len(seen)) - 1)::INT AS distance FROM routes GROUP BY work, concept
