-- uses: parent_cascade, indexable_resources, transform_keys, judged_attempts
WITH steps AS (
    SELECT
        seq,
        steps.uri,
        steps.action,
        epoch_us(received_ts) AS arrived,
        lead(arrived) OVER (PARTITION BY steps.uri ORDER BY arrived, seq) AS next_step,
        arrived + 3600000000 AS deadline
    FROM parent_cascade AS steps
    JOIN accepted_messages USING (seq)
),
addresses AS (
    SELECT uri, source_uri, transform_key
    FROM transform_keys
    JOIN indexable_resources USING (uri)
    WHERE indexable AND state = 'found'
),
responses AS (
    SELECT addresses.uri, {'landed': epoch_us(fetched_ts), 'fetch_id': fetch_id, 'is_ok': verdict = 'ok'} AS response
    FROM addresses
    JOIN judged_attempts AS attempts ON attempts.uri = source_uri AND attempts.transform_key = addresses.transform_key
),
waits AS (
    SELECT
        seq,
        uri,
        arrived,
        next_step <= deadline AS was_ended,
        max(response) FILTER (response.landed <= arrived) AS on_arrival,
        max(response) FILTER (
            response.is_ok AND response.landed > arrived AND response.landed <= least(deadline, next_step)
        ) AS meanwhile
    FROM steps
    SEMI JOIN addresses USING (uri)
    LEFT JOIN responses USING (uri)
    WHERE action = 'update'
    GROUP BY ALL
),
updates AS (
    SELECT
        *,
        CASE
            WHEN meanwhile IS NOT NULL THEN 'after_wait'
            WHEN on_arrival.is_ok THEN 'at_once'
            WHEN was_ended THEN 'superseded'
            ELSE 'expired'
        END AS outcome,
        coalesce(meanwhile.fetch_id, if(on_arrival.is_ok, on_arrival.fetch_id, NULL)) AS fetch_id
    FROM waits
),
writes AS (
    SELECT id AS uri, false AS is_step, 0 AS arrived, 0 AS seq, len(flatten([f.vals FOR f IN fields])) AS value_count
    FROM search_docs
    UNION ALL
    SELECT uri, true, arrived, seq, NULL FROM steps WHERE action = 'remove'
    UNION ALL
    SELECT updates.uri, true, arrived, seq, 1 + len(flatten([f.vals FOR f IN fields IF f.field <> 'id']))
    FROM updates
    JOIN judged_attempts USING (fetch_id)
),
documents AS (
    SELECT uri, value_count::INT AS value_count
    FROM writes
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY is_step DESC, arrived DESC, seq DESC) = 1
)
SELECT seq, uri, outcome, fetch_id, value_count FROM updates LEFT JOIN documents USING (uri)
