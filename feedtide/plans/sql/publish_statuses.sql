SELECT event_id, username, content, lang,
       replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS created_at,
       hashtags
FROM published_posts
