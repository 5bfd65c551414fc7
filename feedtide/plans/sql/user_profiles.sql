WITH once AS (SELECT DISTINCT * FROM posts WHERE username IS NOT NULL),
main AS (
    SELECT username, lang AS main_lang
    FROM once
    WHERE lang IS NOT NULL
    GROUP BY username, lang
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, lang) = 1
)
SELECT username, count(*) AS posts, count(DISTINCT created_at::DATE) AS active_days,
       min(created_at) AS first_at, max(created_at) AS last_at, avg(length(content)) AS mean_len,
       main_lang, coalesce(sum(favourites), 0)::BIGINT AS favourites
FROM once
LEFT JOIN main USING (username)
GROUP BY username, main_lang
