WITH minutes AS (
    SELECT 'count_history' AS source, window_start, lang AS name, toots::DOUBLE AS value FROM count_history
    UNION ALL
    SELECT 'length_history', window_start, username, avg_len FROM length_history
),
aged AS (SELECT *, window_start < max(window_start::DATE) OVER () - 14 AS is_old FROM minutes)
SELECT source, 'day' AS grain, window_start::DATE::TIMESTAMP AS period_start, name,
       count(*) AS windows, count(value) AS measured, sum(value) AS total
FROM aged WHERE is_old GROUP BY ALL
UNION ALL
SELECT source, 'minute', window_start, name, 1, (value IS NOT NULL)::BIGINT, value FROM aged WHERE NOT is_old
