-- The resources that have named fields.
-- uses: transform_keys, judged_responses
SELECT keys.uri, keys.transform_key, fields
FROM transform_keys AS keys
JOIN judged_responses AS responses
    ON responses.uri = keys.source_uri AND responses.transform_key = keys.transform_key
WHERE verdict = 'ok'
