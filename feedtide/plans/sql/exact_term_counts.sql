-- What approx_frequent_terms estimates, for all terms.
SELECT term, count(*) AS occurrences FROM (SELECT unnest(words) AS term FROM post_words) GROUP BY term
