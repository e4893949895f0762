-- uses: judged_messages
SELECT seq, uri, action, verdict FROM judged_messages
