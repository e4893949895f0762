-- uses: history_files_sync
SELECT
    name,
    count(*) AS writes,
    count(DISTINCT written.uri) AS uris,
    count(*) FILTER (written.uri <> kept.uri OR written.text <> kept.text) AS lost,
    kept.uri AS kept_uri,
    kept.seq AS kept_seq
FROM history_writes AS written
JOIN history_files_sync AS kept USING (name)
GROUP BY ALL
HAVING count(*) > 1
