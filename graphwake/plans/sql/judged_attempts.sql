-- Every transform response with its verdict and named fields.
WITH attempts AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed
    FROM (SELECT DISTINCT * FROM transform_results)
),
shaped AS (
    SELECT *, list_distinct(json_type(parsed, '$[*]')) = ['OBJECT'] AS has_shape FROM attempts
),
all_members AS (
    SELECT
        fetch_id,
        unnest(json_keys(parsed, '$[0]')) AS field,
        unnest(json_extract(parsed, '$[0].*')) AS items,
        generate_subscripts(json_keys(parsed, '$[0]'), 1) AS place
    FROM shaped
    WHERE has_shape
),
members AS (
    SELECT
        fetch_id,
        list({'field': field, 'vals': json_extract_string(items, '$[*]')} ORDER BY field) AS fields,
        bool_or(
            json_type(items) IS DISTINCT FROM 'ARRAY'
            OR list_has_any(json_type(items, '$[*]'), ['NULL', 'ARRAY', 'OBJECT'])
        ) AS has_bad_field
    FROM (SELECT * FROM all_members QUALIFY place = max(place) OVER (PARTITION BY fetch_id, field))
    GROUP BY fetch_id
)
SELECT
    uri,
    transform_key,
    fetch_id,
    fetched_ts,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'fetch_failed'
        WHEN parsed IS NULL THEN 'bad_json'
        WHEN has_shape IS NOT TRUE THEN 'bad_shape'
        WHEN has_bad_field THEN 'bad_field'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict = 'ok' THEN coalesce(fields, []) END AS fields
FROM shaped
LEFT JOIN members USING (fetch_id)
