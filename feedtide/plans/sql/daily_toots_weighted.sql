SELECT *,
       toots / nullif(sum(toots) OVER (PARTITION BY date), 0) AS share,
       (sum(toots) OVER (PARTITION BY lang ORDER BY date RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS toots_7d
FROM (
    SELECT window_start::DATE AS date, lang, count(*) AS windows, sum(toots)::BIGINT AS toots
    FROM count_history
    GROUP BY ALL
)
