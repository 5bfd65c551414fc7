SELECT date, lang, (row_number() OVER (PARTITION BY date, lang ORDER BY engagement DESC, post_id))::INTEGER AS place,
       post_id, username, engagement
FROM (
    SELECT DISTINCT created_at::DATE AS date, coalesce(lang, 'unknown') AS lang, post_id, username,
           coalesce(favourites, 0) + coalesce(reblogs, 0) AS engagement
    FROM posts
    WHERE created_at IS NOT NULL
)
QUALIFY place <= 10
