-- What approx_active_users estimates.
SELECT grain, date_trunc(grain, created_at)::DATE AS period_start, coalesce(lang, 'unknown') AS lang,
       count(DISTINCT post_id) AS posts, count(DISTINCT username) AS users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM posts)
WHERE username IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
