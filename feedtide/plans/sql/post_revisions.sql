WITH firsts AS (SELECT status_id, kind, min(received_at) AS arrival FROM status_events GROUP BY ALL),
waits AS (
    SELECT post.arrival::DATE AS date,
           date_diff('microsecond', post.arrival, edit.arrival) / 60e6 AS to_edit,
           date_diff('microsecond', post.arrival, removal.arrival) / 60e6 AS to_delete
    FROM firsts AS post
    LEFT JOIN firsts AS edit ON edit.status_id = post.status_id AND edit.kind = 'status.update'
    LEFT JOIN firsts AS removal ON removal.status_id = post.status_id AND removal.kind = 'delete'
    WHERE post.kind = 'update' AND post.status_id IS NOT NULL
)
SELECT date, count(*) AS posts, count(to_edit) AS edited, count(to_delete) AS deleted,
       avg(if(to_edit < 0, 0, to_edit)) AS minutes_to_edit,
       avg(if(to_delete < 0, 0, to_delete)) AS minutes_to_delete
FROM waits
GROUP BY date
