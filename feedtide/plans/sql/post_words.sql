-- The English posts that survive cleaning, with their words other than stop words.
SELECT post_id, created_at, text_clean,
       [word FOR word IN regexp_extract_all(lower(text_clean), '[a-z]+') IF NOT list_contains(stops, word)] AS words
FROM (
    SELECT DISTINCT post_id, created_at,
           (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stops,
           content.regexp_replace('<[^>]*>', ' ', 'g')
                  .regexp_replace('http[^[:space:]]+', '', 'g')
                  .regexp_replace('@\w+', '', 'g')
                  .regexp_replace('[^a-zA-Z[:space:]]', '', 'g') AS text_clean
    FROM posts
    WHERE lang = 'en'
)
WHERE text_clean <> ''
