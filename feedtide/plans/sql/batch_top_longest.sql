SELECT (row_number() OVER (ORDER BY avg_len DESC NULLS LAST, username, window_start, window_end))::INTEGER AS place,
       window_start, window_end, username, avg_len
FROM length_history
QUALIFY place <= 10
