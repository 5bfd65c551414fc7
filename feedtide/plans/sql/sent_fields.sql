-- Every message, with its members as a map of texts and its hashtags as a list.
SELECT message_id, logged_at, body, fields, hashtags,
       coalesce(json_type(try(decode(body)::JSON)) = 'OBJECT', false) AS is_object
FROM feed_messages
LEFT JOIN (
    SELECT message_id,
           map(list(key), list(value ->> '$')) AS fields,
           any_value(value ->> '$[*]') FILTER (key = 'hashtags' AND type = 'ARRAY') AS hashtags
    FROM body_members
    GROUP BY message_id
) USING (message_id)
