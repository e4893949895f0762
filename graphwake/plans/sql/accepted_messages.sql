-- uses: judged_messages
SELECT * FROM judged_messages WHERE verdict = 'accepted'
