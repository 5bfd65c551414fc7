SELECT window_start::DATE AS date, lang, count(*) AS total_toots FROM count_history GROUP BY ALL
