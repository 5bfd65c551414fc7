WITH active AS (
    SELECT DISTINCT username, date_trunc('week', created_at)::DATE AS monday
    FROM posts
    WHERE username IS NOT NULL AND created_at IS NOT NULL
),
starters AS (SELECT username, min(monday) AS cohort_week FROM active GROUP BY username),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM starters GROUP BY cohort_week)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS users, cohort_users,
       count(*) / cohort_users AS retention
FROM active
JOIN starters USING (username)
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, monday, cohort_users
