-- The points that user_segments clusters, before they are standardised.
SELECT username, count(*) AS posts,
       ln(1 + count(*)) AS volume,
       ln(1 + avg(coalesce(length(content), 0))) AS verbosity,
       avg(coalesce(len(hashtags) > 0, false)::INTEGER) AS tagging,
       count(in_reply_to_id) / count(*) AS replying
FROM (SELECT DISTINCT * FROM posts)
WHERE username IS NOT NULL
GROUP BY username
