SELECT window_start, window_end, username, avg_len, count(*) AS copies FROM length_history GROUP BY ALL
