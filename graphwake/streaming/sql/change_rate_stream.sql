-- uses: uri_parts
SELECT
    repository,
    to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start,
    count(*) FILTER (action = 'update') AS updates,
    count(*) FILTER (action = 'remove') AS removals,
    count(*) FILTER (received_ts > ts + INTERVAL 10 MINUTES) AS late
FROM accepted_messages
JOIN uri_parts USING (uri)
WHERE ts IS NOT NULL
GROUP BY ALL
