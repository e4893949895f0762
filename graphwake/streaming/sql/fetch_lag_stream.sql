-- uses: accepted_messages
SELECT seq, updates.uri, fetch_id, (epoch_us(fetched_ts) - epoch_us(received_ts)) // 1000 AS lag_ms
FROM accepted_messages AS updates
LEFT JOIN (SELECT * FROM export_documents WHERE status = 200) AS fetches
    ON fetches.uri = updates.uri AND fetched_ts BETWEEN received_ts AND received_ts + INTERVAL 1 HOUR
WHERE action = 'update'
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY fetched_ts, fetch_id) = 1
