WITH english AS (SELECT *, date_trunc('minute', created_at) AS window_start FROM published_posts WHERE lang = 'en'),
user_windows AS (
    SELECT window_start, username, count(*) AS toots, avg(length(content)) AS avg_len
    FROM english
    WHERE window_start <= (SELECT max(created_at) - INTERVAL 2 MINUTE FROM english)
    GROUP BY ALL
)
SELECT window_start::DATE AS date, count(DISTINCT window_start) AS total_windows, sum(toots)::BIGINT AS toots,
       count(*) AS user_windows, avg(avg_len) AS mean_len
FROM user_windows
GROUP BY ALL
