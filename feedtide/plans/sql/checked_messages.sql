-- Every message with its typed fields and status.
SELECT message_id, logged_at, body, hashtags,
       fields['username'] AS username, fields['content'] AS content, fields['lang'] AS lang,
       CASE WHEN regexp_full_match(fields['created_at'], '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(fields['created_at'] AS TIMESTAMP)
            WHEN regexp_full_match(fields['created_at'], '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(fields['created_at'] AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
       END AS created_at,
       CASE WHEN NOT is_object THEN 'not_json' WHEN created_at IS NULL THEN 'bad_time' ELSE 'ok' END AS status
FROM sent_fields
