SELECT username, max(size) AS peak_posts, first(created_at ORDER BY size DESC, created_at) AS peak_start,
       count(*) AS posts
FROM (
    SELECT username, created_at,
           count(*) OVER (
               PARTITION BY username ORDER BY epoch_us(created_at) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
           ) AS size
    FROM (SELECT DISTINCT post_id, username, created_at FROM posts)
    WHERE username IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY username
HAVING peak_posts >= 10
