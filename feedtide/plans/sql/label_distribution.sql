SELECT if(target = 0, 0, 1) AS label, count(*) AS "count",
       count(*) FILTER (target IS NULL OR target NOT IN (0, 4)) AS odd_targets
FROM labelled_tweets
GROUP BY ALL
