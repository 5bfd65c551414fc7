SELECT window_start, window_end, coalesce(username, 'unknown') AS username, avg(length(content)) AS avg_len
FROM english_messages
GROUP BY window_start, window_end, english_messages.username
