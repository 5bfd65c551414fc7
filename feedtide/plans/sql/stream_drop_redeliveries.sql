SELECT DISTINCT username, created_at, lang, content FROM timed_messages
