-- uses: history_writes
SELECT name, uri, seq, text
FROM history_writes
QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC, depth) = 1
