WITH filled AS (
    SELECT lang, isodow(window_start) AS weekday, hour(window_start) AS hour_of_day, sum(toots) AS posted
    FROM count_history
    GROUP BY ALL
),
cells AS (
    SELECT * FROM (SELECT DISTINCT lang FROM count_history), range(1, 8) AS days(weekday), range(24) AS hours(hour_of_day)
)
SELECT lang, weekday::INTEGER AS weekday, hour_of_day::INTEGER AS hour_of_day, coalesce(posted, 0)::BIGINT AS toots,
       coalesce(posted, 0) / nullif(sum(posted) OVER (PARTITION BY lang), 0) AS share
FROM cells
LEFT JOIN filled USING (lang, weekday, hour_of_day)
