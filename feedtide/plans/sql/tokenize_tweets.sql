SELECT row_id, words, filtered_words FROM tweet_words WHERE is_loaded
