WITH archived AS (SELECT DISTINCT post_id, username, content, lang FROM posts),
winners AS (
    SELECT status_id AS post_id, username, content, lang
    FROM status_fields
    WHERE status_id IS NOT NULL AND kind IN ('update', 'status.update') AND has_account
    QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY edited_at DESC NULLS LAST, event_id DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS outcome FROM archived ANTI JOIN winners USING (post_id)
    UNION ALL
    SELECT *, if(post_id IN (SELECT post_id FROM archived), 'updated', 'inserted') FROM winners
)
SELECT * FROM merged ANTI JOIN status_events ON post_id = status_id AND kind = 'delete'
