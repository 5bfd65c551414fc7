WITH named AS (
    SELECT username, created_at,
           created_at > lag(created_at) OVER (PARTITION BY username ORDER BY created_at) + INTERVAL 30 MINUTE AS follows_pause
    FROM timed_messages
    WHERE username IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY username ORDER BY created_at) AS pauses FROM named
)
SELECT username, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS messages
FROM numbered
GROUP BY username, pauses
HAVING last_at <= (SELECT max(created_at) - INTERVAL 31 MINUTE FROM named)
