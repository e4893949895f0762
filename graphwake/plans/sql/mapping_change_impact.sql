-- uses: mapped_fields, parse_named_fields, indexable_resources
WITH compared AS (
    SELECT *
    FROM (SELECT uri, field, list_sort(list(DISTINCT value)) AS old_set FROM parse_named_fields GROUP BY ALL)
    FULL JOIN (SELECT uri, field, list_sort(list(value)) AS new_set FROM mapped_fields GROUP BY ALL)
        USING (uri, field)
)
SELECT
    transform_key,
    field,
    count(*) FILTER (old_set = new_set) AS same,
    count(*) FILTER (old_set <> new_set) AS changed,
    count(*) FILTER (old_set IS NULL) AS gained,
    count(*) FILTER (new_set IS NULL) AS lost
FROM compared
JOIN named_fields USING (uri)
JOIN indexable_resources USING (uri)
WHERE indexable AND field <> 'id'
GROUP BY ALL
