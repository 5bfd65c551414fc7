WITH hourly AS (
    SELECT tag, date_trunc('hour', created_at) AS hour_start, count(DISTINCT username) AS users
    FROM post_tags
    WHERE username IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT *, coalesce(sum(users) OVER day_before, 0)::BIGINT AS prior, 24 * users / (prior + 24) AS score
    FROM hourly
    WINDOW day_before AS (
        PARTITION BY tag ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, users DESC, tag))::INTEGER AS place,
       tag, users, prior, score
FROM scored
WHERE users >= 2
QUALIFY place <= 5
