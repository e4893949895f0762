SELECT message_id, seq, base_url, identifier, event_type, count(*) OVER (PARTITION BY message_id) AS deliveries
FROM (SELECT DISTINCT * FROM change_events WHERE message_id IS NOT NULL)
QUALIFY seq = min(seq) OVER (PARTITION BY message_id)
