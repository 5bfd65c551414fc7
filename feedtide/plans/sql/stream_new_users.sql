SELECT username, min(created_at) AS first_at, first(message_id ORDER BY created_at, message_id) AS first_message_id
FROM english_messages
WHERE username IS NOT NULL AND username NOT IN (SELECT username FROM length_history)
GROUP BY username
