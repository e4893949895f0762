WITH judged AS (
    SELECT
        *,
        regexp_full_match(base_uri, '([^\p{Cc}\p{Z}"<>\\^`{|}%]|%[0-9A-Fa-f]{2})*')
            AND base_uri NOT LIKE '%#%#%' AS is_valid
    FROM reindex_requests
)
SELECT
    request_id,
    CASE WHEN is_valid THEN base_uri END AS uri,
    recursive_param IS NULL OR recursive_param = 'true' AS is_recursive,
    if(is_valid, 200, 400) AS status,
    CASE
        WHEN base_uri IS NULL THEN 'Error: the baseURI parameter must be specified'
        WHEN NOT is_valid THEN 'Error: the baseURI is invalid'
        ELSE 'Reindexing started'
    END AS message
FROM judged
