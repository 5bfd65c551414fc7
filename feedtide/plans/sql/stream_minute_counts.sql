SELECT window_start, window_end, lang, count(*) AS "count"
FROM english_messages
WHERE window_end <= (SELECT max(created_at) - INTERVAL 1 MINUTE FROM english_messages)
GROUP BY ALL
