WITH active AS (
    SELECT DISTINCT username, created_at::DATE AS active_on, min(created_at::DATE) OVER (PARTITION BY username) AS first_on
    FROM posts
    WHERE username IS NOT NULL AND created_at IS NOT NULL
)
SELECT date,
       count(*) FILTER (active_on = date) AS day_users,
       count(DISTINCT username) AS week_users,
       count(*) FILTER (first_on = date) AS new_users
FROM (SELECT DISTINCT active_on AS date FROM active)
JOIN active ON active_on BETWEEN date - 6 AND date
GROUP BY date
