WITH arrivals AS (
    SELECT window_end,
           max(created_at) OVER (ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM english_messages
)
SELECT delay_seconds,
       count(window_end) AS messages,
       count(*) FILTER (window_end <= newest - to_seconds(delay_seconds)) AS late,
       count(DISTINCT window_end) FILTER (window_end <= newest - to_seconds(delay_seconds)) AS windows_hit
FROM (VALUES (0), (60), (300), (900), (3600)) AS delays(delay_seconds)
LEFT JOIN arrivals ON true
GROUP BY delay_seconds
