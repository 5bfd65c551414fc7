SELECT last_window, lead(last_window) OVER (ORDER BY last_window) AS next_window,
       date_diff('minute', last_window, next_window) - 1 AS missing_minutes
FROM (SELECT DISTINCT date_trunc('minute', window_start) AS last_window FROM count_history)
QUALIFY missing_minutes >= 15
