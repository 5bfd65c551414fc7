SELECT username, count(*) AS toot_count FROM length_history GROUP BY username HAVING count(*) > 3
