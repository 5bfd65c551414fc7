SELECT date_trunc('hour', created_at) AS hour_start, coalesce(lang, 'unknown') AS lang,
       count(*) AS messages, avg(length(content)) AS mean_len
FROM timed_messages
GROUP BY 1, 2
