-- The values whose percentiles approx_length_percentiles estimates.
SELECT coalesce(lang, 'unknown') AS lang, list(length(content)) AS lengths
FROM (SELECT DISTINCT * FROM posts)
WHERE content IS NOT NULL
GROUP BY ALL
