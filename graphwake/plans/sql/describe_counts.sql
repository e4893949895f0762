WITH stored AS (SELECT DISTINCT * FROM store_triples),
ends AS (
    SELECT s AS uri, p FROM stored WHERE s_kind = 'uri'
    UNION ALL
    SELECT o, NULL FROM stored WHERE o_kind = 'uri'
)
SELECT uri, count(p) AS outbound, count(DISTINCT p) AS predicates, count(*) - count(p) AS inbound
FROM ends
GROUP BY uri
