-- uses: accepted_messages
SELECT uri, action, seq, ts FROM accepted_messages QUALIFY seq = max(seq) OVER (PARTITION BY uri)
