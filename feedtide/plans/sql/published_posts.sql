SELECT * FROM status_fields WHERE kind = 'update' AND has_account AND has_tags AND created_at IS NOT NULL
