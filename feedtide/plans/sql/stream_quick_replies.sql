SELECT DISTINCT reply.post_id AS reply_id, parent.post_id AS parent_id,
       reply.username AS reply_user, parent.username AS parent_user,
       (epoch_us(reply.created_at) - epoch_us(parent.created_at)) / 1e6 AS delay_seconds
FROM posts AS reply
JOIN posts AS parent ON reply.in_reply_to_id = parent.post_id AND reply.post_id <> parent.post_id
WHERE delay_seconds BETWEEN 0 AND 3600
