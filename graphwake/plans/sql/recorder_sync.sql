-- uses: graph_deliveries
SELECT uri, bool_or(action = 'update') AS updated, bool_or(action = 'remove') AS removed
FROM graph_deliveries
GROUP BY uri
