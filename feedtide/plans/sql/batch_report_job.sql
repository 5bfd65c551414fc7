SELECT (SELECT count(*) FROM count_history) AS count_rows,
       (SELECT count(*) FROM length_history) AS length_rows,
       (SELECT count(*) FROM (SELECT username FROM length_history GROUP BY username HAVING count(*) > 3)) AS active_users,
       (SELECT count(DISTINCT window_start::DATE) FROM count_history) AS days,
       (SELECT avg(avg_len) FROM length_history) AS mean_len
