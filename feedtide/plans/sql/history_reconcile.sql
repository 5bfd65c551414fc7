WITH counts AS (SELECT window_start, sum(toots)::BIGINT AS posted FROM count_history WHERE lang = 'en' GROUP BY ALL),
lengths AS (SELECT window_start, count(DISTINCT username) AS authors FROM length_history GROUP BY ALL)
SELECT window_start,
       CASE WHEN posted IS NULL THEN 'no_counts'
            WHEN authors IS NULL THEN 'no_lengths'
            WHEN authors > posted THEN 'too_few_toots' END AS problem,
       coalesce(posted, 0) AS toots, coalesce(authors, 0) AS users
FROM counts
FULL JOIN lengths USING (window_start)
WHERE problem IS NOT NULL
