-- uses: accepted_messages, parent_chains
SELECT seq, 0 AS depth, uri, action FROM accepted_messages
UNION ALL
SELECT seq, depth, reached, action
FROM accepted_messages
JOIN parent_chains ON origin = uri
WHERE action = 'update'
