-- uses: named_parents
WITH RECURSIVE routes AS (
    SELECT DISTINCT child AS uri, child AS ancestor, [child] AS seen FROM named_parents
    UNION ALL
    SELECT uri, parent, list_append(seen, parent)
    FROM routes
    JOIN named_parents ON child = ancestor
    WHERE NOT list_contains(seen, parent)
)
SELECT uri, ancestor, (min(len(seen)) - 1)::INT AS distance FROM routes WHERE uri <> ancestor GROUP BY ALL
