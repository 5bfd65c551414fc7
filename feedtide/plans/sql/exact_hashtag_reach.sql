-- What stream_hashtag_reach estimates.
SELECT date_trunc('hour', created_at) AS hour_start, tag, count(*) AS messages, count(DISTINCT username) AS users
FROM (SELECT *, unnest(tags) AS tag FROM timed_messages)
WHERE username IS NOT NULL
GROUP BY ALL
