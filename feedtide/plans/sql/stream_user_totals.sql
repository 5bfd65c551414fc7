SELECT username, count(*) AS messages, min(created_at) AS first_at, max(created_at) AS last_at,
       avg(length(content)) AS mean_len,
       first(content ORDER BY created_at DESC, message_id DESC) AS last_content
FROM english_messages
WHERE username IS NOT NULL
GROUP BY username
HAVING count(*) > 3
