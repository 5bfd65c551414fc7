SELECT row_id, label, text_clean FROM cleaned_tweets WHERE is_loaded
