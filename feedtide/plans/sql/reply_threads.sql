WITH RECURSIVE once AS (SELECT DISTINCT post_id, in_reply_to_id FROM posts),
placed(post_id, root_id, depth) AS (
    SELECT post_id, post_id, 0
    FROM once
    WHERE in_reply_to_id IS NULL OR in_reply_to_id NOT IN (SELECT post_id FROM once)
    UNION ALL
    SELECT once.post_id, root_id, depth + 1 FROM once JOIN placed ON in_reply_to_id = placed.post_id
)
SELECT post_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM once
LEFT JOIN placed USING (post_id)
