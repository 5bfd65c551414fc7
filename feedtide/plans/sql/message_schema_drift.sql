SELECT key AS field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, min(logged_at) AS first_logged, max(logged_at) AS last_logged,
       CASE WHEN key IN ('username', 'content') THEN 'both'
            WHEN key IN ('lang', 'created_at') THEN 'stream'
            WHEN key IN ('id', 'timestamp', 'hashtags', 'favourites', 'reblogs') THEN 'tail'
            ELSE 'none' END AS read_by
FROM body_members
GROUP BY ALL
