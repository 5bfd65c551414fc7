WITH chances AS (
    SELECT term,
           (positive_occurrences + 1) / sum(positive_occurrences + 1) OVER () AS if_positive,
           (occurrences - positive_occurrences + 1) / sum(occurrences - positive_occurrences + 1) OVER () AS if_negative
    FROM top_terms
),
prior AS (
    SELECT ln((count(*) FILTER (label = 1) + 1) / (count(*) FILTER (label = 0) + 1)) AS log_odds
    FROM cleaned_tweets
    WHERE is_loaded
),
evidence AS (
    SELECT row_id, sum(ln(if_positive / if_negative)) AS log_odds
    FROM (SELECT row_id, unnest(filtered_words) AS term FROM tweet_words WHERE NOT is_loaded)
    JOIN chances USING (term)
    GROUP BY row_id
)
SELECT row_id AS line_id, label,
       1 / (1 + exp(-(SELECT log_odds FROM prior) - coalesce(evidence.log_odds, 0))) AS probability
FROM cleaned_tweets
LEFT JOIN evidence USING (row_id)
WHERE NOT is_loaded
