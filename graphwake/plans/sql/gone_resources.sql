-- The URIs whose last message is a removal.
-- uses: accepted_messages
SELECT uri, max(seq) AS removed_seq FROM accepted_messages GROUP BY uri HAVING arg_max(action, seq) = 'remove'
