-- The top-level members of each body that is a JSON object. Of a repeated key the last one counts.
SELECT message_id, logged_at, member.key, member.value, member.type
FROM (SELECT *, try(decode(body)::JSON) AS document FROM feed_messages), json_each(document) AS member
WHERE json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
