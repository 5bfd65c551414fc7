SELECT window_start::DATE AS date, count(*) AS total_windows FROM count_history GROUP BY ALL
