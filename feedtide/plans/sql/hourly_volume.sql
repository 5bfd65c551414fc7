-- The series that volume_forecast continues, without its empty hours.
SELECT date_trunc('hour', window_start) AS hour_start, sum(toots) AS toots FROM count_history GROUP BY ALL
