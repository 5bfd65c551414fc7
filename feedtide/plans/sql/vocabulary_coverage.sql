WITH known AS (
    SELECT post_id, count(*) AS hits
    FROM (SELECT post_id, unnest(words) AS term FROM post_words)
    JOIN top_terms USING (term)
    GROUP BY post_id
)
SELECT created_at::DATE AS date, count(*) AS posts, sum(len(words))::BIGINT AS tokens,
       coalesce(sum(hits), 0)::BIGINT AS known_tokens, known_tokens / nullif(tokens, 0) AS coverage,
       count(*) - count(hits) AS blind_posts
FROM post_words
LEFT JOIN known USING (post_id)
WHERE created_at IS NOT NULL
GROUP BY 1
