SELECT *, coalesce(sum(toots) OVER day_before, 0) / 24 AS baseline
FROM (
    SELECT lang, date_trunc('hour', window_start) AS hour_start, sum(toots)::BIGINT AS toots
    FROM count_history
    GROUP BY ALL
)
WINDOW day_before AS (
    PARTITION BY lang ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY hour_start >= min(hour_start) OVER () + INTERVAL 24 HOUR AND toots >= 10 AND toots > 3 * baseline
