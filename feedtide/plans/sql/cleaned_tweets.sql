-- Both deliveries, labelled and cleaned. The model learns from the loaded one.
SELECT is_loaded, row_id,
       if(target = 0, 0, 1) AS label,
       tweet.regexp_replace('http[^[:space:]]+', '', 'g')
            .regexp_replace('@\w+', '', 'g')
            .regexp_replace('[^a-zA-Z[:space:]]', '', 'g') AS text_clean
FROM (
    SELECT true AS is_loaded, row_id, target, tweet FROM labelled_tweets
    UNION ALL
    SELECT false, line_id, target, tweet FROM good_csv_lines
)
WHERE text_clean <> ''
