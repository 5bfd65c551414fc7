WITH uses AS (SELECT created_at, unnest(tags) AS tag FROM timed_messages),
placed AS (
    SELECT tag, time_bucket(INTERVAL 5 MINUTE, created_at) - to_minutes(unnest([0, 5])) AS window_start FROM uses
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, tag, count(*) AS messages
FROM placed
WHERE window_start <= (SELECT max(created_at) - INTERVAL 11 MINUTE FROM uses)
GROUP BY ALL
