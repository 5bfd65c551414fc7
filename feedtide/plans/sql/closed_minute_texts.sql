-- The texts whose scores stream_sentiment_windows sums up.
SELECT window_start,
       content.regexp_replace('<[^>]*>', ' ', 'g')
              .regexp_replace('http[^[:space:]]+', '', 'g')
              .regexp_replace('@\w+', '', 'g')
              .regexp_replace('[^a-zA-Z[:space:]]', '', 'g') AS text_clean
FROM english_messages
WHERE text_clean <> ''
QUALIFY window_start <= max(created_at) OVER () - INTERVAL 2 MINUTE
