-- uses: accepted_messages
WITH own AS (
    SELECT * FROM store_triples WHERE s IN (SELECT uri FROM accepted_messages WHERE action = 'remove')
),
affected AS (
    SELECT s AS uri, s AS subject FROM own
    UNION
    SELECT s, o FROM own WHERE o_kind = 'uri' AND (starts_with(o, s || '/') OR starts_with(o, s || '#'))
)
SELECT uri, subject, count(s) AS triple_count
FROM affected
LEFT JOIN (SELECT DISTINCT * FROM store_triples) ON s = subject
GROUP BY ALL
