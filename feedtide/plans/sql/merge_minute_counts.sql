WITH stored AS (SELECT window_start, lang, sum(toots)::BIGINT AS toots FROM count_history GROUP BY ALL),
fresh AS (SELECT window_start, coalesce(lang, 'unknown') AS lang, count(*) AS messages FROM timed_messages GROUP BY 1, 2)
SELECT window_start, lang, coalesce(stored.toots, 0) + coalesce(messages, 0) AS toots, coalesce(messages, 0) AS added,
       CASE WHEN messages IS NULL THEN 'kept' WHEN stored.toots IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM stored
FULL JOIN fresh USING (window_start, lang)
