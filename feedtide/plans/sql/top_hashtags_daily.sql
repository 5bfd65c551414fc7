SELECT date, (row_number() OVER (PARTITION BY date ORDER BY posts DESC, tag))::INTEGER AS place, tag, posts, users
FROM (
    SELECT created_at::DATE AS date, tag, count(*) AS posts, count(DISTINCT username) AS users
    FROM post_tags
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
