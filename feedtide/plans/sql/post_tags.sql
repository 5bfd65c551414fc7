SELECT DISTINCT post_id, username, created_at, lower(hashtag) AS tag
FROM (SELECT *, unnest(hashtags) AS hashtag FROM posts)
WHERE hashtag <> ''
