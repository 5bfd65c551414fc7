-- The messages with a readable time, with their minute and their tags.
SELECT *,
       date_trunc('minute', created_at) AS window_start,
       date_trunc('minute', created_at) + INTERVAL 1 MINUTE AS window_end,
       list_distinct([lower(tag) FOR tag IN hashtags IF tag <> '']) AS tags
FROM checked_messages
WHERE status = 'ok'
