SELECT message_id, fields['id'] AS id, fields['timestamp'] AS "timestamp", fields['username'] AS username,
       fields['content'] AS content, hashtags, fields['favourites'] AS favourites, fields['reblogs'] AS reblogs
FROM sent_fields
