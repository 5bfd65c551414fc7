SELECT date_trunc('hour', logged_at) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (status = 'not_json') AS not_json,
       count(*) FILTER (status <> 'not_json' AND lang IS NULL) AS no_lang,
       count(*) FILTER (lang <> 'en') AS other_lang,
       count(*) FILTER (lang = 'en' AND status = 'bad_time') AS bad_time,
       count(*) FILTER (lang = 'en' AND status = 'ok') AS kept,
       count(*) FILTER (body IS NOT NULL AND delivery > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY body ORDER BY message_id) AS delivery FROM checked_messages)
GROUP BY ALL
