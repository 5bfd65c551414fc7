-- The pairs of texts whose scores reply_sentiment sums up.
SELECT parent.created_at::DATE AS date, parent.text_clean AS parent_text, reply.text_clean AS reply_text
FROM (SELECT DISTINCT post_id, in_reply_to_id FROM posts WHERE post_id <> in_reply_to_id) AS link
JOIN post_words AS reply ON reply.post_id = link.post_id
JOIN post_words AS parent ON parent.post_id = link.in_reply_to_id AND parent.created_at IS NOT NULL
