-- uses: gone_resources
WITH subjects AS (
    SELECT s, s_kind, count(*) AS triple_count FROM (SELECT DISTINCT * FROM store_triples) GROUP BY ALL
),
judged AS (
    SELECT s, triple_count, arg_max(uri, length(uri)) AS root
    FROM subjects
    LEFT JOIN gone_resources
        ON s_kind = 'uri' AND (s = uri OR starts_with(s, uri || '/') OR starts_with(s, uri || '#'))
    GROUP BY s, s_kind, triple_count
)
SELECT
    s,
    max(root) AS removed_by,
    sum(triple_count)::BIGINT AS triples_before,
    sum(if(root IS NULL, triple_count, 0))::BIGINT AS triples_after
FROM judged
GROUP BY s
