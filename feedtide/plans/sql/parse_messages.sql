SELECT message_id, status, username, content, lang, created_at, hashtags FROM checked_messages
