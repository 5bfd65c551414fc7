SELECT date_trunc('hour', logged_at) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (seconds < 0) AS early,
       count(*) FILTER (seconds BETWEEN 0 AND 60) AS within_minute,
       count(*) FILTER (seconds > 60 AND seconds <= 3600) AS within_hour,
       count(*) FILTER (seconds > 3600 AND seconds <= 86400) AS within_day,
       count(*) FILTER (seconds > 86400) AS later,
       max(seconds) AS max_lag_seconds
FROM (SELECT logged_at, date_diff('microsecond', created_at, logged_at) / 1e6 AS seconds FROM timed_messages)
GROUP BY ALL
