-- Every status event with the fields of its payload.
SELECT event_id, received_at, kind, status_id,
       json_type(status) = 'OBJECT' AS is_object,
       json_type(status, '$.account') = 'OBJECT' AS has_account,
       json_type(status, '$.tags') = 'ARRAY' AS has_tags,
       status ->> '$.account.username' AS username,
       status ->> '$.account.server' AS server,
       coalesce((status ->> '$.account.bot') = 'true', false) AS is_bot,
       status ->> '$.content' AS content,
       CASE WHEN json_exists(status, '$.language') THEN status ->> '$.language' ELSE 'unknown' END AS lang,
       try_cast(status ->> '$.created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       try_cast(status ->> '$.edited_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS edited_at,
       [(tag ->> '$.name') FOR tag IN json_extract(status, '$.tags[*]')] AS hashtags
FROM (SELECT *, try(payload::JSON) AS status FROM status_events)
