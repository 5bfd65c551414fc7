SELECT is_loaded, row_id, label, words,
       [word FOR word IN words IF NOT list_contains(stops, word)] AS filtered_words
FROM (
    SELECT *,
           (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stops,
           regexp_replace(lower(text_clean), '[[:space:]]+$', '') AS trimmed,
           if(trimmed = '', [], string_split_regex(trimmed, '[[:space:]]')) AS words
    FROM cleaned_tweets
)
