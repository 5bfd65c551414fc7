SELECT server, count(*) AS posts, count(DISTINCT username) AS users, count(*) FILTER (is_bot) / count(*) AS bot_share
FROM (SELECT DISTINCT status_id, coalesce(server, 'unknown') AS server, username, is_bot FROM published_posts)
WHERE status_id IS NOT NULL
GROUP BY server
