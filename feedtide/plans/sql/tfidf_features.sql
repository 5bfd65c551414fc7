SELECT row_id, term, term_index, count(*) AS tf, count(*) * idf AS weight
FROM (SELECT row_id, unnest(filtered_words) AS term FROM tweet_words WHERE is_loaded)
JOIN top_terms USING (term)
GROUP BY row_id, term, term_index, idf
