-- Each message once, with its URI, action and verdict.
SELECT DISTINCT
    *,
    rtrim(base_url, '/') || identifier AS uri,
    CASE WHEN event_type = 'urn:repo#NODE_REMOVED' THEN 'remove' ELSE 'update' END AS action,
    CASE
        WHEN message_id IS NULL THEN 'no_message_id'
        WHEN uri IS NULL THEN 'no_address'
        WHEN regexp_full_match(uri, '([^\p{Cc}\p{Z}"<>\\^`{|}%]|%[0-9A-Fa-f]{2})*') AND uri NOT LIKE '%#%#%'
            THEN 'accepted'
        ELSE 'invalid_uri'
    END AS verdict
FROM change_events
