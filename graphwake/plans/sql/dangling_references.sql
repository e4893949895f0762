-- uses: gone_resources
SELECT DISTINCT s, p, o, removed_seq
FROM store_triples
JOIN gone_resources ON uri = o
WHERE o_kind = 'uri' AND s NOT IN (SELECT uri FROM gone_resources)
