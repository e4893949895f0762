-- uses: export_writes
SELECT path, uri, seq, bytes, sha256
FROM export_writes
QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC NULLS LAST, depth) = 1
