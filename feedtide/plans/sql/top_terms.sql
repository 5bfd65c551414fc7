SELECT term,
       (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INTEGER AS term_index,
       count(*) AS occurrences,
       count(*) FILTER (label = 1) AS positive_occurrences,
       count(DISTINCT row_id) AS doc_freq,
       ln(((SELECT count(*) FROM cleaned_tweets WHERE is_loaded) + 1) / (count(DISTINCT row_id) + 1)) AS idf
FROM (SELECT row_id, label, unnest(filtered_words) AS term FROM tweet_words WHERE is_loaded)
GROUP BY term
QUALIFY term_index < 10000
